WITH updates AS (
    SELECT * FROM (${channel_readings})
    WHERE is_complete
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT channel_id, u.channel_name, u.subscribers, u.reported_videos, u.created_date, total_views,
       fetched_at AS updated_at
FROM updates u LEFT JOIN channels USING (channel_id)
UNION ALL
SELECT channel_id, channel_name, subscribers, reported_videos, created_date, total_views, NULL
FROM channels ANTI JOIN updates USING (channel_id)
