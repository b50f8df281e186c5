WITH classified AS (
    SELECT line_id, CASE
        WHEN contains(url, 'rl.example') THEN ['video', regexp_extract(url, '[^/]*$')]
        WHEN contains(url, 'reel.example/watch')
            THEN ['video', nullif(regexp_extract(url, '[?&]v=([\w-]+)', 1), '')]
        WHEN contains(url, 'reel.example/playlist')
            THEN ['playlist', nullif(regexp_extract(url, 'list=([\w-]+)', 1), '')]
        WHEN NOT (contains(url, 'reel.example/channel') OR contains(url, '@')) THEN NULL
        WHEN contains(url, '/channel/') THEN ['channel', regexp_extract(url, '(?s).*/channel/(.*)', 1)]
        WHEN contains(url, '/@') THEN ['channel', regexp_extract(url, '(?s).*/@(.*)', 1)]
    END AS source
    FROM source_urls
)
SELECT line_id, if(source[2] IS NULL, NULL, source[1]) AS kind, source[2] AS identifier FROM classified
