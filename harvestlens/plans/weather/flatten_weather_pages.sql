-- uses: page_documents
WITH records AS (
    SELECT page_id, code, unnest(results) AS record, generate_subscripts(results, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.results[*]') AS results FROM page_documents)
)
SELECT page_id, CAST(place AS INTEGER) AS record_no, code,
    record ->> 'station' AS station,
    CASE WHEN strftime(TRY_CAST(record ->> 'date' AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
            = (record ->> 'date')
         THEN TRY_CAST(record ->> 'date' AS TIMESTAMP) END AS date,
    record ->> 'datatype' AS datatype,
    record ->> 'attributes' AS attributes,
    CAST(record ->> 'value' AS DOUBLE) AS value
FROM records
