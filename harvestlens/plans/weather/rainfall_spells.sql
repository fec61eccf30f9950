-- uses: precipitation_anomaly
WITH abnormal AS (
    SELECT country, year, round(zscore, 9) AS score, if(zscore < 0, 'dry', 'wet') AS kind,
        year - row_number() OVER (PARTITION BY country, zscore < 0 ORDER BY year) AS run
    FROM precipitation_anomaly
    WHERE abs(round(zscore, 9)) > 1
)
SELECT country, kind, min(year) AS first_year, max(year) AS last_year,
    arg_max(score, abs(score)) AS peak_zscore
FROM abnormal
GROUP BY country, kind, run
HAVING count(*) >= 2
