-- Yearly weather from the station feed, under uniform country names.
-- uses: uniform_locations
WITH stations AS (
    SELECT country, date, datatype, avg(value) AS value
    FROM station_readings JOIN uniform_locations USING (code)
    WHERE datatype IN ('TAVG', 'PRCP') AND value IS NOT NULL
        AND date BETWEEN TIMESTAMP '1961-01-01' AND TIMESTAMP '2017-01-01'
    GROUP BY country, code, station, date, datatype
)
SELECT country, CAST(year(date) AS INTEGER) AS year,
    avg(value) FILTER (datatype = 'TAVG') AS tavg,
    avg(value) FILTER (datatype = 'PRCP') AS prcp
FROM stations
WHERE country IN (SELECT country FROM stations GROUP BY country HAVING count(DISTINCT datatype) = 2)
GROUP BY ALL
