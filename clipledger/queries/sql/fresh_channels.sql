-- A channel-table row for every channel in videos.
SELECT channel_id, channel_name, subscribers, total_hours, reported_videos, total_views, tags, topics, created_date
FROM (${channel_rollup})
JOIN (${channel_term_sets}) USING (channel_id)
LEFT JOIN (${flatten_channels}) USING (channel_id)
