SELECT audio_language, count(*) AS video_count, coalesce(sum(length_seconds), 0)::BIGINT AS sum_seconds,
       sum_seconds / 3600 AS total_hours, coalesce(sum(views), 0)::BIGINT AS total_views
FROM (${unique_videos})
WHERE audio_language <> ''
GROUP BY audio_language
