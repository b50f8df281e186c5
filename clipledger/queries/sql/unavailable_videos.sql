WITH seen AS (${sightings}),
last_checks AS (
    SELECT *
    FROM (
        SELECT unnest(string_split(request_key, ',')) AS video_id, response_id, fetched_at
        FROM (${successes})
        WHERE endpoint = 'videos' AND doc IS NOT NULL
    )
    WHERE video_id <> ''
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT video_id, fetched_at AS checked_at,
       (SELECT max(fetched_at) FROM seen WHERE video_id = c.video_id) AS last_seen_at,
       (SELECT count(*) FROM videos WHERE video_id = c.video_id) AS stored_rows
FROM last_checks c ANTI JOIN seen USING (video_id, response_id)
