WITH missing AS (
    SELECT line_id, count(DISTINCT video_id) AS missing_videos
    FROM (${new_video_ids}) ANTI JOIN (${unavailable_videos}) USING (video_id)
    GROUP BY line_id
),
lines AS (
    SELECT line_id, url, kind, identifier, if(kind = 'playlist', 'playlist_items', 'search_videos') AS endpoint,
           if(kind = 'handle', channel_id, identifier) AS request_key,
           identifier IN (
               SELECT request_key FROM (${answers})
               WHERE endpoint = 'search_channel' AND page_no = 0 AND doc IS NOT NULL
           ) AS was_searched
    FROM source_urls JOIN (${classify_urls}) USING (line_id) LEFT JOIN (${resolve_handles}) ON identifier = handle
)
SELECT line_id, url, kind,
       CASE WHEN coalesce(identifier, '') = '' OR (kind = 'handle' AND request_key IS NULL AND was_searched)
            THEN 'rejected'
            WHEN kind <> 'video' AND complete IS NOT true THEN 'listing_open'
            WHEN missing_videos > 0 THEN 'videos_open'
            ELSE 'processed' END AS status,
       coalesce(missing_videos, 0) AS missing_videos
FROM lines LEFT JOIN (${listing_progress}) USING (endpoint, request_key) LEFT JOIN missing USING (line_id)
