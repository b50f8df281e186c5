-- The items with a video id on the answered pages of playlists and channel searches.
SELECT endpoint, request_key, page_no, pos,
       if(endpoint = 'search_videos', item ->> '$.id.videoId',
          coalesce(item ->> '$.contentDetails.videoId', item ->> '$.snippet.resourceId.videoId')) AS video_id
FROM (
    SELECT endpoint, request_key, page_no, unnest(items) AS item, unnest(range(len(items)))::INT AS pos
    FROM (${answers})
    WHERE endpoint IN ('playlist_items', 'search_videos')
)
WHERE video_id IS NOT NULL
