SELECT r.endpoint, to_timestamp(floor(epoch_us(r.fetched_at) / 3600e6) * 3600) AS hour_start, count(*) AS attempts,
       count(is_quota) AS failures, count(*) FILTER (is_quota) AS quota_errors, failures / attempts AS failure_rate
FROM (SELECT DISTINCT * FROM responses) r LEFT JOIN (${fetch_errors}) USING (response_id)
GROUP BY r.endpoint, hour_start
