SELECT channel_id, channel_name, subscribers, reported_videos, created_date, count(*) AS ingested_rows,
       count(DISTINCT video_id) AS catalog_videos, coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(length_seconds), 0) / 3600 AS total_hours
FROM (${expand_urls})
JOIN (${latest_lookups}) USING (video_id)
LEFT JOIN (${flatten_channels}) USING (channel_id)
WHERE channel_id <> ''
GROUP BY ALL
