SELECT response_id, feed, http_status,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status' ELSE 'unparseable' END AS reason
FROM landed_responses
WHERE http_status IS DISTINCT FROM 200 OR body IS NULL OR NOT json_valid(body) OR json_type(CAST(body AS JSON)) <> 'OBJECT'
