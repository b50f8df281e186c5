WITH packed AS (
    SELECT *, struct_pack(video_id, title, channel_id, author, description, category, topics, length_seconds,
                          published_at, audio_language, views, tags) AS content
    FROM videos
)
SELECT batch_id, row_seq, video_id, title, views, count(*) OVER (PARTITION BY video_id) AS copies,
       row_number() OVER stored AS copy_no,
       content IS NOT DISTINCT FROM first_value(content) OVER stored AS same_as_first
FROM packed
WINDOW stored AS (PARTITION BY video_id ORDER BY batch_id, row_seq)
QUALIFY copies > 1
