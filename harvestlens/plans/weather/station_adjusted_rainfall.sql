-- uses: station_rainfall
WITH RECURSIVE sweeps AS (
    SELECT 1 AS sweep, *, avg(figure) OVER (PARTITION BY code, year) AS level FROM station_rainfall
    UNION ALL
    SELECT sweep + 1, code, station, year, figure,
        avg(figure - station_offset) OVER (PARTITION BY code, year)
    FROM (
        SELECT *, avg(figure - level) OVER (PARTITION BY code, station) AS station_offset
        FROM sweeps WHERE sweep < 10
    )
)
SELECT code, year, count(*) AS stations, avg(figure) AS plain_prcp, min(level) AS adjusted_prcp
FROM sweeps
WHERE sweep = 10
GROUP BY ALL
