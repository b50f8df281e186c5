WITH titled AS (
    SELECT *, lower(trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g'), ' ')) AS plain_title
    FROM (${unique_videos})
)
SELECT video_id, channel_id, length_seconds,
       first_value(video_id) OVER (alike ORDER BY published_at NULLS LAST, video_id) AS original_video_id,
       count(*) OVER alike AS group_size
FROM titled
WHERE plain_title <> '' AND length_seconds > 0
WINDOW alike AS (PARTITION BY plain_title, length_seconds)
QUALIFY group_size > 1
