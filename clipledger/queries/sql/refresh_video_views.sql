WITH latest AS (
    SELECT * FROM (${sightings})
    WHERE stated_views IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)
SELECT video_id, batch_id, row_seq, v.views AS old_views, coalesce(stated_views, v.views) AS views,
       fetched_at AS refreshed_at
FROM (${unique_videos}) v LEFT JOIN latest USING (video_id)
