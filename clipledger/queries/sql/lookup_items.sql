-- Every item of the readable, successful video lookups.
SELECT *, item ->> '$.id' AS video_id,
       try_cast(regexp_extract(item ->> '$.statistics.viewCount', '^-?[0-9]+$') AS BIGINT) AS stated_views,
       item ->> '$.contentDetails.duration' AS duration
FROM (
    SELECT response_id, unnest(range(len(items)))::INT AS pos, fetched_at, unnest(items) AS item
    FROM (${successes})
    WHERE endpoint = 'videos'
)
