WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS size
    FROM (SELECT DISTINCT channel_id, unnest(tags) AS tag FROM videos)
    WHERE channel_id <> '' AND tag <> ''
    QUALIFY size >= 10
)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared_tags,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM uses a JOIN uses b ON a.tag = b.tag AND a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.size, b.size
HAVING jaccard >= 0.5
