WITH lines AS (SELECT line_id, trim(url, ' ') AS url FROM source_urls),
rules(rule_no, kind, url_like, marker) AS (VALUES
    (1, 'playlist', '%playlist?%', '?list='), (2, 'playlist', '%playlist?%', '&list='),
    (3, 'video', '%watch?%', '?v='), (4, 'video', '%watch?%', '&v='),
    (5, 'video', '%', '/v/'), (6, 'video', '%', 'rl.example/'), (7, 'video', '%', 'shorts/'),
    (8, 'channel', '%', '/channel/'), (9, 'handle', '%', '/@'), (10, 'handle', '@%', '@')
),
sources AS (
    SELECT line_id, url, kind,
           regexp_extract(substr(url, strpos(url, marker) + length(marker)), '^[^/?&#]*') AS identifier
    FROM lines JOIN rules ON url LIKE url_like AND contains(url, marker)
    WHERE identifier <> ''
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY rule_no) = 1
)
SELECT kind, identifier, min(line_id) AS first_line_id, count(*) AS line_count, count(DISTINCT url) AS spellings
FROM sources
GROUP BY ALL
