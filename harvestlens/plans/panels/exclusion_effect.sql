-- uses: production_changes, changed_territories
WITH scenario_gdp AS (
    SELECT unnest(['none', 'crops', 'all']) AS scenario, *,
        coalesce(country IN (FROM changed_territories), false) AS listed
    FROM gdp
), classes AS (
    SELECT DISTINCT scenario, country, year, listed, ntile(5) OVER (
        PARTITION BY scenario, year ORDER BY amount NULLS FIRST, country NULLS FIRST) AS class
    FROM scenario_gdp
    WHERE NOT (scenario = 'all' AND listed)
), joined AS (
    SELECT DISTINCT scenario, country, year, item, change, class
    FROM production_changes JOIN weather USING (country, year) JOIN classes USING (country, year)
    WHERE item IS NOT NULL AND NOT (scenario = 'crops' AND source = 'crops' AND listed)
)
SELECT scenario, item, count(*) AS transactions, count(DISTINCT country) AS countries,
    CAST(first(class ORDER BY class_rows DESC, class) AS INTEGER) AS majority_class,
    max(class_rows) / count(*) AS majority_share
FROM (SELECT *, count(*) OVER (PARTITION BY scenario, item, class) AS class_rows FROM joined)
GROUP BY scenario, item
HAVING countries >= 50 AND transactions >= 1000
