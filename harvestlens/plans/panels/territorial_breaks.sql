-- uses: all_production
SELECT country, now.year, count(*) AS series,
    count(*) FILTER (now.production <= past.production / 2) AS halved,
    count(*) FILTER (now.production >= past.production * 2) AS doubled
FROM all_production AS now
JOIN (SELECT * REPLACE (year + 1 AS year) FROM all_production) AS past
    USING (source, country, item, year)
WHERE now.production > 0 AND past.production > 0
GROUP BY country, now.year
HAVING series >= 3 AND (halved > series / 2 OR doubled > series / 2)
