WITH finds AS (
    SELECT DISTINCT response_id, unnest(items) ->> '$.id.videoId' AS video_id, fetched_at AS found_at
    FROM (${successes})
    WHERE endpoint = 'search_videos'
)
SELECT f.response_id, f.video_id, found_at, min(fetched_at) AS looked_up_at,
       (epoch_us(looked_up_at) - epoch_us(found_at)) / 1e6 AS delay_seconds
FROM (FROM finds ANTI JOIN videos USING (video_id) WHERE video_id IS NOT NULL) f
LEFT JOIN (${sightings}) s
    ON s.video_id = f.video_id AND epoch_us(fetched_at) - epoch_us(found_at) BETWEEN 0 AND 3600e6
GROUP BY f.response_id, f.video_id, found_at
