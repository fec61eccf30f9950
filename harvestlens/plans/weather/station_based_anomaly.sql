-- uses: station_rainfall
WITH histories AS (
    SELECT code, station, avg(figure) AS mean, stddev_pop(figure) AS stddev
    FROM station_rainfall
    GROUP BY ALL
    HAVING count(*) >= 10 AND count(DISTINCT round(figure, 6)) > 1
)
SELECT country, year, count(*) AS stations, avg((figure - mean) / stddev) AS anomaly
FROM station_rainfall JOIN histories USING (code, station) JOIN location_codes USING (code)
GROUP BY ALL
