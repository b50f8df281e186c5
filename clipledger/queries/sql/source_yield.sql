WITH reached AS (
    SELECT *, line_id = min(line_id) OVER video AS is_first, count(*) OVER video = 1 AS is_sole
    FROM (SELECT DISTINCT line_id, video_id FROM (${expand_urls}))
    WINDOW video AS (PARTITION BY video_id)
)
SELECT line_id, kind, count(video_id) AS listed_videos, count(batch_id) AS stored_videos,
       coalesce(sum(length_seconds), 0) / 3600 AS stored_hours,
       count(*) FILTER (is_first AND batch_id IS NULL) AS new_videos, count(*) FILTER (is_sole) AS sole_videos
FROM (${classify_urls}) LEFT JOIN reached USING (line_id) LEFT JOIN (${unique_videos}) USING (video_id)
GROUP BY line_id, kind
