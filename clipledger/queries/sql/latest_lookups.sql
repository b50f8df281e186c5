-- The latest flattened row of each video.
SELECT * EXCLUDE (pos, fetched_at) FROM (${flatten_videos})
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
