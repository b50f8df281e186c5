WITH uploaded AS (SELECT DISTINCT channel_id, video_id FROM (${channel_upload_videos})),
searched AS (SELECT DISTINCT channel_id, video_id FROM (${channel_search_videos})),
missed AS (FROM uploaded EXCEPT FROM searched),
missing AS (FROM (FROM uploaded UNION FROM searched) ANTI JOIN videos USING (video_id)),
counted AS (
    SELECT channel_id, reported_videos,
           (SELECT count(*) FROM uploaded WHERE channel_id = p.channel_id) AS upload_videos,
           (SELECT count(*) FROM missed WHERE channel_id = p.channel_id) AS missed_by_search,
           (SELECT count(DISTINCT video_id) FROM videos WHERE channel_id = p.channel_id) AS catalog_videos,
           (SELECT count(*) FROM missing WHERE channel_id = p.channel_id) AS missing_videos
    FROM (${flatten_channels}) p
)
SELECT *, if(reported_videos > 0, catalog_videos / reported_videos, NULL) AS coverage FROM counted
