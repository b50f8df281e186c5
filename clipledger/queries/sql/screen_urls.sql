WITH matched AS (
    SELECT line_id, [m FOR m IN [
        ['playlist', regexp_extract(url, 'playlist\?list=([^&]+)', 1)],
        ['video', regexp_extract(url, '(watch\?v=|/v/)([\w-]+)', 2)],
        ['channel', regexp_extract(url, '/channel/([^/]+)', 1)],
        ['handle', regexp_extract(url, '@([^/]+)', 1)]
    ] IF m[2] <> ''][1] AS source
    FROM source_urls
)
SELECT line_id, source[1] AS kind, source[2] AS identifier,
       coalesce(kind IN ('playlist', 'channel'), false) AS accepted
FROM matched
