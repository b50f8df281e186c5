WITH answered AS (
    SELECT endpoint, request_key AS target FROM (${answers})
    WHERE page_no = 0 AND doc IS NOT NULL
),
listings AS (
    SELECT if(kind = 'playlist', 'playlist_items', 'search_videos') AS endpoint, identifier AS request_key
    FROM (${classify_urls}) WHERE kind IN ('playlist', 'channel')
    UNION SELECT 'search_videos', channel_id FROM (${resolve_handles})
),
uploaders AS (
    SELECT channel_id FROM videos
    UNION SELECT channel_id FROM (${new_video_ids}) JOIN (${latest_lookups}) USING (video_id)
    EXCEPT SELECT channel_id FROM channels
),
unasked AS (
    SELECT video_id FROM (${pending_video_ids})
    EXCEPT SELECT video_id FROM (${sightings})
    EXCEPT SELECT video_id FROM (${unavailable_videos})
),
first_pages AS (
    SELECT 'search_channel' AS endpoint, handle AS target FROM (${resolve_handles})
    UNION SELECT 'channel_stats', channel_id FROM uploaders
    EXCEPT FROM answered
    UNION SELECT 'videos', video_id FROM unasked
)
SELECT *, 0 AS page_no, NULL AS page_token FROM first_pages WHERE target <> ''
UNION ALL
SELECT endpoint, request_key, coalesce(resume_page_no, 0), resume_token
FROM listings LEFT JOIN (${listing_progress}) USING (endpoint, request_key)
WHERE request_key <> '' AND complete IS NOT true
