WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY page_no, pos) - 1 AS n FROM (${new_video_ids})
)
SELECT line_id, (n // 50)::INT AS batch_no, count(*)::INT AS id_count,
       string_agg(video_id, ',' ORDER BY n) AS request_key
FROM numbered
GROUP BY ALL
