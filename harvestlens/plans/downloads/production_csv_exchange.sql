-- uses: all_production
SELECT source, nullif(country, '') AS country, year, nullif(item, '') AS item, production
FROM all_production
