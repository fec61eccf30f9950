-- uses: production_features, precipitation_anomaly, gdp_quintiles, training_transactions
SELECT stage, year, count(*) AS row_count, count(DISTINCT country) AS countries
FROM (
    SELECT source AS stage, year, country FROM production_features
    UNION ALL SELECT 'weather', year, country FROM precipitation_anomaly
    UNION ALL SELECT 'gdp', year, country FROM gdp_quintiles
    UNION ALL SELECT 'full_data', year, country FROM training_transactions
)
GROUP BY stage, year
