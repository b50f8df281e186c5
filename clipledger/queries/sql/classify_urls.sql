WITH classified AS (
    SELECT line_id, CASE
        WHEN contains(url, 'playlist?list=') THEN ['playlist', split_part(url, 'list=', 2)]
        WHEN contains(url, 'watch?v=') THEN ['video', split_part(split_part(url, 'watch?v=', 2), '&', 1)]
        WHEN contains(url, 'rl.example/') THEN ['video', split_part(split_part(url, 'rl.example/', 2), '?', 1)]
        WHEN contains(url, 'shorts/') THEN ['video', split_part(split_part(url, 'shorts/', 2), '?', 1)]
        WHEN contains(url, '/channel/') THEN ['channel', split_part(url, '/channel/', 2)]
        WHEN contains(url, '@') THEN ['handle', split_part(url, '@', 2)]
    END AS source
    FROM source_urls
)
SELECT line_id, source[1] AS kind, source[2] AS identifier FROM classified
