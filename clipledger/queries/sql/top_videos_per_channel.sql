SELECT channel_id, (row_number() OVER (channel ORDER BY views DESC, video_id))::INT AS place,
       video_id, title, views, views / nullif(sum(views) OVER channel, 0) AS view_share
FROM (${unique_videos})
WHERE views IS NOT NULL AND channel_id <> ''
WINDOW channel AS (PARTITION BY channel_id)
QUALIFY place <= 5
