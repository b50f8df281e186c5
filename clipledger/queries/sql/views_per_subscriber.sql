WITH seen AS (SELECT *, item ->> '$.snippet.channelId' AS channel_id FROM (${sightings})),
readings AS (SELECT * FROM (${channel_readings}) WHERE stated_subscribers IS NOT NULL AND subscribers IS NOT NULL)
SELECT s.response_id, pos, video_id, s.channel_id, s.fetched_at, stated_views AS views, subscribers,
       r.fetched_at AS subscribers_at, if(subscribers > 0, stated_views / subscribers, NULL) AS ratio
FROM seen s LEFT JOIN readings r ON r.channel_id = s.channel_id AND r.fetched_at <= s.fetched_at
QUALIFY row_number() OVER (PARTITION BY s.response_id, pos ORDER BY r.fetched_at DESC, r.response_id DESC) = 1
