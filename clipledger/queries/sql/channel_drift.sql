WITH unstored AS (
    SELECT channel_id, trim(unnest(tags), ' ') AS tag FROM videos WHERE channel_id <> ''
    EXCEPT
    SELECT channel_id, trim(unnest(tags), ' ') FROM channels
)
SELECT channel_id,
       CASE WHEN s.channel_id IS NULL THEN 'catalog_only' WHEN c.channel_id IS NULL THEN 'table_only'
            ELSE 'both' END AS status,
       s.total_views AS stored_views, c.total_views AS current_views,
       c.total_views - s.total_views AS view_change, s.total_hours AS stored_hours,
       c.total_hours AS current_hours, coalesce(n.new_tags, 0) AS new_tags
FROM channels s
FULL JOIN (${channel_rollup}) c USING (channel_id)
LEFT JOIN (SELECT channel_id, count(*) AS new_tags FROM unstored WHERE tag <> '' GROUP BY ALL) n USING (channel_id)
