WITH kept AS (
    SELECT video_id, fetched_at, stated_views AS views
    FROM (${sightings})
    WHERE stated_views IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY response_id DESC, pos DESC) = 1
)
SELECT video_id, fetched_at, lag(fetched_at) OVER in_time AS previous_at, views,
       views - lag(views) OVER in_time AS gained_views,
       gained_views / ((epoch_us(fetched_at) - epoch_us(previous_at)) / 86400e6) AS views_per_day
FROM kept
WINDOW in_time AS (PARTITION BY video_id ORDER BY fetched_at)
QUALIFY previous_at IS NOT NULL
