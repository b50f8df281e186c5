WITH months AS (
    SELECT audio_language, date_trunc('month', make_timestamp(epoch_us(published_at)))::DATE AS month_start,
           count(*) AS video_count, coalesce(sum(length_seconds), 0) AS seconds
    FROM (${unique_videos})
    WHERE published_at IS NOT NULL AND audio_language <> ''
    GROUP BY ALL
)
SELECT m.audio_language, m.month_start, m.video_count, m.seconds / 3600 AS total_hours,
       sum(e.seconds) / 3600 AS running_hours,
       sum(e.seconds) FILTER (date_diff('month', e.month_start, m.month_start) < 12) / 3600 AS trailing_hours
FROM months m JOIN months e ON e.audio_language = m.audio_language AND e.month_start <= m.month_start
GROUP BY ALL
