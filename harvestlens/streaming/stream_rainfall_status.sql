-- uses: precipitation_anomaly
SELECT country, count(*) OVER (PARTITION BY country) AS years, year AS latest_year, zscore,
    CASE WHEN zscore IS NULL THEN 'unknown'
         WHEN round(zscore, 9) < -1 THEN 'dry'
         WHEN round(zscore, 9) > 1 THEN 'wet'
         ELSE 'normal' END AS band
FROM precipitation_anomaly
WHERE prcp IS NOT NULL
QUALIFY year = max(year) OVER (PARTITION BY country)
