-- Each distinct video's tags, trimmed and in lower case.
SELECT DISTINCT video_id, channel_id, lower(trim(raw_tag, ' ')) AS tag
FROM (SELECT video_id, channel_id, unnest(tags) AS raw_tag FROM (${unique_videos}))
WHERE tag <> ''
