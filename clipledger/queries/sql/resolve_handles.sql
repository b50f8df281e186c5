SELECT handle, items[1] ->> '$.snippet.channelId' AS channel_id,
       CASE WHEN channel_id IS NOT NULL THEN 'resolved' WHEN response_id IS NULL THEN 'not_fetched'
            ELSE 'no_hit' END AS outcome
FROM (SELECT DISTINCT identifier AS handle FROM (${classify_urls}) WHERE kind = 'handle')
LEFT JOIN (${answers}) ON endpoint = 'search_channel' AND page_no = 0 AND request_key = handle
