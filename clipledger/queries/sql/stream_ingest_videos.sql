SELECT * EXCLUDE (response_id, pos, fetched_at), response_id, fetched_at
FROM (${flatten_videos}) ANTI JOIN videos USING (video_id)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at, response_id, pos) = 1
