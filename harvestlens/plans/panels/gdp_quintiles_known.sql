SELECT country, year, max(amount) AS amount, CAST(ntile(5) OVER poorest_first AS INTEGER) AS class,
    ['Low Income', 'Lower Middle Income', 'Middle Income', 'Upper Middle Income',
        'High Income'][class] AS income
FROM gdp
WHERE country IS NOT NULL AND gdp.amount IS NOT NULL
GROUP BY country, year
WINDOW poorest_first AS (PARTITION BY year ORDER BY max(amount), country)
