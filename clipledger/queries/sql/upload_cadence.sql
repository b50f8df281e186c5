WITH uploads AS (
    SELECT channel_id, published_at, make_timestamp(epoch_us(published_at))::DATE AS day,
           (epoch_us(published_at) - lag(epoch_us(published_at)) OVER in_time) // 1000000 AS gap
    FROM (${unique_videos})
    WHERE published_at IS NOT NULL AND channel_id <> ''
    WINDOW in_time AS (PARTITION BY channel_id ORDER BY published_at)
),
streaks AS (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY channel_id, streak) AS days
    FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY channel_id ORDER BY day))::INT AS streak FROM uploads)
)
SELECT channel_id, count(*) AS video_count, max(published_at) AS last_published_at,
       quantile_disc(gap, 0.5) AS median_gap_seconds, max(gap) AS longest_gap_seconds,
       max(days) AS longest_streak_days
FROM streaks
GROUP BY channel_id
