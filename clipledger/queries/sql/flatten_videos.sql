SELECT r.* REPLACE (
    item ->> '$.snippet.description' AS description,
    coalesce(c.category, 'Unknown') AS category,
    coalesce(full_seconds, 0) AS length_seconds,
    coalesce(item ->> '$.snippet.defaultAudioLanguage', 'Unknown') AS audio_language
)
FROM (${flatten_videos_raw}) r
JOIN (${sightings}) USING (response_id, pos)
LEFT JOIN (${normalize_durations}) USING (duration)
LEFT JOIN categories c ON c.category_id = r.category
