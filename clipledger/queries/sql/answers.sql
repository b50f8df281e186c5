-- The latest success of each request.
SELECT * FROM (${successes})
QUALIFY row_number() OVER (
    PARTITION BY endpoint, request_key, page_no ORDER BY fetched_at DESC, response_id DESC
) = 1
