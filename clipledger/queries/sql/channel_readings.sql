-- What each successful channel lookup says, and whether that is a complete profile.
WITH fields AS (
    SELECT request_key AS channel_id, fetched_at, response_id, items[1] ->> '$.snippet.title' AS channel_name,
           split_part(items[1] ->> '$.snippet.publishedAt', 'T', 1) AS day,
           items[1] ->> '$.statistics.subscriberCount' AS stated_subscribers,
           coalesce(items[1] ->> '$.statistics.videoCount', '0') AS stated_videos,
           json_type(items[1], '$.statistics') = 'OBJECT' AND (items[1] ->> '$.snippet.publishedAt') IS NOT NULL
               AS has_parts
    FROM (${successes})
    WHERE endpoint = 'channel_stats'
)
SELECT channel_id, fetched_at, response_id, channel_name, stated_subscribers,
       try_cast(regexp_extract(coalesce(stated_subscribers, '0'), '^-?[0-9]+$') AS BIGINT) AS subscribers,
       try_cast(regexp_extract(stated_videos, '^-?[0-9]+$') AS BIGINT) AS reported_videos,
       try_cast(regexp_extract(day, '^\d{4}-\d\d-\d\d$') AS DATE) AS created_date,
       has_parts AND channel_name IS NOT NULL AND subscribers IS NOT NULL AND reported_videos IS NOT NULL
           AS is_complete
FROM fields
