SELECT channel_id, channel_name, subscribers, reported_videos, created_date
FROM (${channel_readings})
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, response_id DESC) = 1 AND is_complete
