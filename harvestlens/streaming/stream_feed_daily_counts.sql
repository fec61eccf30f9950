SELECT CAST(reported_at AS DATE) AS day, code, count(*) AS readings,
    count(*) FILTER (value IS NULL) AS missing_values, CAST(sum(copies - 1) AS BIGINT) AS repeats
FROM (SELECT *, count(*) AS copies FROM station_readings GROUP BY ALL)
GROUP BY ALL
