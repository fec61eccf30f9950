-- uses: production_features, precipitation_anomaly, gdp_quintiles
SELECT DISTINCT country, year, item, change, rain.zscore, class
FROM production_features
JOIN precipitation_anomaly AS rain USING (country, year)
JOIN gdp_quintiles USING (country, year)
