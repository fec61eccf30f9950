WITH histories AS (
    SELECT country, avg(prcp) AS mean, if(min(prcp) = max(prcp), 0, stddev_pop(prcp)) AS stddev
    FROM weather GROUP BY country
)
SELECT country, year, prcp, mean, stddev, (prcp - mean) / nullif(stddev, 0) AS zscore
FROM weather JOIN histories USING (country)
