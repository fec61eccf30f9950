-- uses: production_features, precipitation_anomaly
SELECT source, item, count(*) AS pairs, count(DISTINCT country) AS countries,
    CASE WHEN count(DISTINCT round(crop.zscore, 9)) > 1
          AND count(DISTINCT round(rain.zscore, 9)) > 1
         THEN corr(crop.zscore, rain.zscore) END AS correlation
FROM production_features AS crop JOIN precipitation_anomaly AS rain USING (country, year)
WHERE crop.zscore IS NOT NULL AND rain.zscore IS NOT NULL
GROUP BY source, item
HAVING pairs >= 30
