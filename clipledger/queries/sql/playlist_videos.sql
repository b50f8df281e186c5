SELECT request_key AS playlist_id, page_no, pos,
       row_number() OVER (PARTITION BY request_key ORDER BY page_no, pos) AS position, video_id
FROM (${listing_entries})
WHERE endpoint = 'playlist_items'
