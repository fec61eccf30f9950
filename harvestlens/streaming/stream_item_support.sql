-- uses: training_transactions
SELECT item, count(DISTINCT country) AS countries, count(DISTINCT (country, year)) AS country_years,
    countries >= 50 AND country_years >= 1000 AS ready
FROM training_transactions
WHERE item IS NOT NULL
GROUP BY item
