SELECT channel_id, coalesce(sum(views), 0)::BIGINT AS total_views, count(DISTINCT video_id) AS catalog_videos,
       coalesce(sum(length_seconds), 0) / 3600 AS total_hours
FROM videos
WHERE channel_id <> ''
GROUP BY channel_id
