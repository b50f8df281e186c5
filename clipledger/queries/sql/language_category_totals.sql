WITH named AS (
    SELECT coalesce(nullif(audio_language, ''), 'Unknown') AS l, coalesce(nullif(category, ''), 'Unknown') AS c,
           channel_id, length_seconds, views
    FROM (${unique_videos})
)
SELECT ['pair', 'language', 'category', 'all'][grouping(l, c) + 1] AS level,
       coalesce(l, '') AS audio_language, coalesce(c, '') AS category, count(*) AS video_count,
       count(DISTINCT nullif(channel_id, '')) AS channel_count,
       coalesce(sum(length_seconds), 0) / 3600 AS total_hours, coalesce(sum(views), 0)::BIGINT AS total_views,
       quantile_disc(length_seconds, 0.5) AS median_seconds
FROM named
GROUP BY CUBE (l, c)
