WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint, request_key, page_no ORDER BY fetched_at, response_id) AS n
    FROM (SELECT DISTINCT * FROM responses)
),
tried AS (
    SELECT endpoint, epoch_us(min(fetched_at)) AS started, count(*) AS attempts,
           min(n) FILTER (http_status = 200) AS success_no,
           epoch_us(min(fetched_at) FILTER (http_status = 200)) AS succeeded
    FROM attempts
    GROUP BY endpoint, request_key, page_no
)
SELECT endpoint, make_timestamp(started)::DATE AS first_day, count(*) AS requests,
       count(*) FILTER (success_no = 1) AS first_try, count(*) FILTER (success_no > 1) AS recovered,
       count(*) FILTER (success_no IS NULL) AS given_up,
       sum(coalesce(success_no - 1, attempts))::BIGINT AS wasted_attempts,
       avg(succeeded - started) FILTER (success_no > 1) / 1e6 AS mean_recovery_seconds
FROM tried
GROUP BY ALL
