-- uses: page_documents
WITH fetched AS (
    SELECT request_id, code,
        CAST(doc ->> '$.metadata.resultset.offset' AS BIGINT) AS first_record,
        CAST(doc ->> '$.metadata.resultset.count' AS BIGINT) AS announced,
        json_array_length(doc, '$.results') AS records,
        coalesce(json_type(doc, '$.results') = 'ARRAY' AND first_record IS NOT NULL, false) AS good,
        coalesce(length(json_keys(doc)) = 0, false) AS empty
    FROM page_documents
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY request_id, code, good, first_record ORDER BY records DESC) = 1 AS longest
    FROM fetched
)
SELECT request_id, code, count(*) AS pages,
    count(*) FILTER (NOT good AND NOT empty) AS failed_pages,
    coalesce(max(announced) FILTER (good), 0) AS expected,
    CAST(coalesce(sum(records) FILTER (good AND longest), 0) AS BIGINT) AS received,
    CASE WHEN bool_or(good) AND received >= expected THEN 'complete'
         WHEN bool_or(good) THEN 'partial'
         WHEN bool_or(empty) THEN 'empty'
         ELSE 'failed' END AS status
FROM ranked
GROUP BY request_id, code
