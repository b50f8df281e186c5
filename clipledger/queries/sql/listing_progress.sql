WITH RECURSIVE good AS (
    SELECT endpoint, request_key, page_no, nullif(doc ->> '$.nextPageToken', '') AS token, len(items) AS item_count
    FROM (${answers})
    WHERE doc IS NOT NULL
),
walked AS (
    SELECT * FROM good WHERE page_no = 0
    UNION ALL
    SELECT g.* FROM walked w JOIN good g
        ON g.endpoint = w.endpoint AND g.request_key = w.request_key AND g.page_no = w.page_no + 1
    WHERE w.token IS NOT NULL
)
SELECT endpoint, request_key, count(page_no) > count(token) AS complete, count(page_no) AS pages_done,
       coalesce(sum(item_count), 0)::BIGINT AS items_done, if(complete, NULL, pages_done)::INT AS resume_page_no,
       if(complete, NULL, arg_max(token, page_no)) AS resume_token
FROM (SELECT DISTINCT endpoint, request_key FROM responses WHERE endpoint IN ('playlist_items', 'search_videos'))
LEFT JOIN walked USING (endpoint, request_key)
GROUP BY endpoint, request_key
