WITH lines AS (${classify_urls})
SELECT line_id, kind, 0 AS page_no, 0 AS pos, identifier AS video_id FROM lines WHERE kind = 'video'
UNION ALL
SELECT line_id, kind, page_no, pos, video_id
FROM lines
LEFT JOIN (${resolve_handles}) ON handle = identifier
JOIN (${listing_entries})
    ON endpoint = if(kind = 'playlist', 'playlist_items', 'search_videos')
    AND request_key = if(kind = 'handle', channel_id, identifier)
WHERE kind <> 'video'
