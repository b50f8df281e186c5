-- Each status-200 response once, with its body as doc if that is a valid JSON object, and its items.
SELECT *, if(json_type(doc, '$.items') = 'ARRAY', json_extract(doc, '$.items[*]'), []) AS items
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM responses
    WHERE http_status = 200
)
