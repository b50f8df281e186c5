WITH errors AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (ORDER BY fetched_at)) > 1800e6 AS after_gap
    FROM (${fetch_errors})
    WHERE is_quota
)
SELECT min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS error_count,
       count(*) FILTER (endpoint = 'videos') AS lookup_errors
FROM (SELECT *, count(*) FILTER (after_gap) OVER (ORDER BY fetched_at) AS outage FROM errors)
GROUP BY outage
