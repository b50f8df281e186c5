SELECT coalesce(max(sum_seconds), 0) AS sum_seconds, max(min_seconds) AS min_seconds,
       max(max_seconds) AS max_seconds, max(mean_seconds) AS mean_seconds,
       coalesce(max(total_duration), '0.00 milliseconds') AS total_duration, max(min_duration) AS min_duration,
       max(max_duration) AS max_duration, max(avg_duration) AS avg_duration,
       coalesce(max(video_count), 0) AS video_count, coalesce(max(unique_channels), 0) AS unique_channels,
       coalesce(max(duplicate_entries), 0) AS duplicate_entries,
       coalesce(max(duplicate_videos), 0) AS duplicate_videos
FROM (${ordered_report})
WHERE section = 'overall'
