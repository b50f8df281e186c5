WITH uploads AS (
    SELECT request_key AS channel_id, items[1] ->> '$.contentDetails.relatedPlaylists.uploads' AS playlist_id
    FROM (${answers})
    WHERE endpoint = 'channel_uploads' AND page_no = 0
)
SELECT channel_id, playlist_id, page_no, pos, video_id FROM uploads JOIN (${playlist_videos}) USING (playlist_id)
