SELECT DISTINCT response_id, endpoint, request_key, page_no, fetched_at, http_status,
       coalesce(http_status = 403 AND contains(body, 'quotaExceeded'), false) AS is_quota,
       if(json_valid(body), body, NULL) ->> '$.error.errors[0].reason' AS reason
FROM responses
WHERE http_status IS DISTINCT FROM 200
