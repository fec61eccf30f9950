SELECT country, year, amount, CAST(ntile(5) OVER poorest_first AS INTEGER) AS class,
    ['Low Income', 'Lower Middle Income', 'Middle Income', 'Upper Middle Income',
        'High Income'][class] AS income
FROM gdp
WINDOW poorest_first AS (PARTITION BY year ORDER BY amount NULLS FIRST, country NULLS FIRST)
