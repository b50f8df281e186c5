WITH uses AS (
    SELECT channel_id, tag, count(*) AS video_count, count(*) OVER (PARTITION BY tag) AS channel_count
    FROM (${folded_tags})
    WHERE channel_id <> ''
    GROUP BY channel_id, tag
),
scored AS (
    SELECT *, video_count * ln((SELECT count(DISTINCT channel_id) FROM uses) / channel_count) AS score FROM uses
)
SELECT channel_id, (row_number() OVER (PARTITION BY channel_id ORDER BY round(score, 9) DESC, tag))::INT AS place,
       tag, video_count, channel_count, score
FROM scored
QUALIFY place <= 10
