WITH codes AS (
    SELECT code FROM location_codes UNION SELECT code FROM station_readings
), counting AS (
    FROM station_readings
    WHERE datatype IN ('TAVG', 'PRCP') AND value IS NOT NULL
        AND date BETWEEN TIMESTAMP '1961-01-01' AND TIMESTAMP '2017-01-01'
)
SELECT code, country, count(DISTINCT station) AS stations,
    count(DISTINCT year(date)) FILTER (datatype = 'TAVG') AS tavg_years,
    count(DISTINCT year(date)) FILTER (datatype = 'PRCP') AS prcp_years,
    CASE WHEN country IS NULL THEN 'unlisted'
         WHEN stations = 0 THEN 'no_data'
         WHEN tavg_years = 0 OR prcp_years = 0 THEN 'one_measure'
         ELSE 'usable' END AS status
FROM codes LEFT JOIN location_codes USING (code) LEFT JOIN counting USING (code)
GROUP BY code, country
