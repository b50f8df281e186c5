WITH RECURSIVE uploaders AS (SELECT video_id, channel_id FROM (${unique_videos}) WHERE channel_id <> ''),
featured AS (SELECT DISTINCT playlist_id, channel_id FROM (${playlist_videos}) JOIN uploaders USING (video_id)),
grouped(channel_id, group_id) USING KEY (channel_id) AS (
    SELECT DISTINCT channel_id, channel_id FROM uploaders
    UNION ALL
    SELECT known.channel_id, min(changed.group_id)
    FROM grouped changed
    JOIN featured a ON a.channel_id = changed.channel_id
    JOIN featured b ON b.playlist_id = a.playlist_id
    JOIN recurring.grouped known ON known.channel_id = b.channel_id AND changed.group_id < known.group_id
    GROUP BY known.channel_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
