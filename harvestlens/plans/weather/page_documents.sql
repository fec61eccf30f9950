-- The landed pages, each with its body as JSON if that is a complete object.
SELECT page_id, request_id, code,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
FROM weather_pages
