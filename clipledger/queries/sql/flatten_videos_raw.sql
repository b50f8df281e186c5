SELECT response_id, pos, fetched_at, video_id, item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.channelId' AS channel_id, item ->> '$.snippet.channelTitle' AS author,
       coalesce(item ->> '$.snippet.description', '') AS description,
       coalesce(item ->> '$.snippet.categoryId', '') AS category,
       coalesce(array_to_string(item ->> '$.topicDetails.topicCategories[*]', ', '), '') AS topics,
       coalesce(clock_seconds, 0) AS length_seconds,
       try_cast(
           regexp_extract(item ->> '$.snippet.publishedAt', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$')
           AS TIMESTAMPTZ
       ) AS published_at,
       coalesce(item ->> '$.snippet.defaultAudioLanguage', '') AS audio_language,
       if((item ->> '$.statistics.viewCount') IS NULL, 0, stated_views) AS views,
       coalesce(array_to_string(item ->> '$.snippet.tags[*]', ', '), '') AS tags
FROM (${sightings}) LEFT JOIN (${normalize_durations}) USING (duration)
