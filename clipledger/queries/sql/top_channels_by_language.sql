WITH supply AS (
    SELECT audio_language, channel_id, count(*) AS video_count,
           coalesce(sum(length_seconds), 0)::BIGINT AS sum_seconds
    FROM (${unique_videos})
    WHERE audio_language <> '' AND channel_id <> ''
    GROUP BY ALL
)
SELECT audio_language, (row_number() OVER (language ORDER BY sum_seconds DESC, channel_id))::INT AS place,
       channel_id, channel_name, video_count, sum_seconds,
       sum_seconds / nullif(sum(sum_seconds) OVER language, 0) AS share
FROM supply LEFT JOIN channels USING (channel_id)
WINDOW language AS (PARTITION BY audio_language)
QUALIFY place <= 20
