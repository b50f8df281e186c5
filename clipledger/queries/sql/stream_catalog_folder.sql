SELECT channel_id, count(*) AS row_count, count(DISTINCT path) AS file_count,
       count(DISTINCT video_id) AS catalog_videos, coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(length_seconds), 0) / 3600 AS total_hours
FROM (${batch_file_rows})
WHERE channel_id IS NOT NULL
GROUP BY channel_id
