WITH offers AS (
    SELECT 0 AS side, video_id, batch_id AS source, row_seq, title, channel_id, audio_language, length_seconds, views
    FROM videos
    UNION ALL
    SELECT 1, video_id, path, row_seq, title, channel_id, audio_language, length_seconds, views
    FROM (${batch_file_rows})
)
SELECT video_id, CASE WHEN side = 1 THEN 'inserted' WHEN max(side) OVER video = 1 THEN 'matched' ELSE 'kept' END
           AS action,
       source, row_seq, title, channel_id, audio_language, length_seconds, views
FROM offers
WHERE video_id IS NOT NULL
WINDOW video AS (PARTITION BY video_id)
QUALIFY row_number() OVER (video ORDER BY side, source, row_seq) = 1
