WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY batch_id, row_seq) = 1 AS kept FROM videos
)
SELECT if(grouping(batch_id) = 1, 'all', 'batch') AS scope, coalesce(batch_id, '') AS batch_id,
       count(*) AS rows_before, count(*) FILTER (kept) AS rows_after, count(*) FILTER (NOT kept) AS rows_removed,
       count(DISTINCT coalesce(channel_id, '')) FILTER (kept) AS channel_count,
       coalesce(sum(length_seconds) FILTER (kept), 0) / 3600 AS total_hours
FROM marked
GROUP BY ROLLUP (batch_id)
