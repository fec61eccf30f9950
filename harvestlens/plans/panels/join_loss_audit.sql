-- uses: all_production, changed_territories
WITH fates AS (
    SELECT source, item,
        country IS NULL OR (source = 'crops' AND country IN (FROM changed_territories)) AS dropped,
        EXISTS (FROM weather WHERE country = p.country AND year = p.year) AS has_weather,
        EXISTS (FROM gdp WHERE country = p.country AND year = p.year) AS has_gdp
    FROM all_production AS p
)
SELECT source, item, count(*) AS row_count,
    count(*) FILTER (dropped) AS excluded,
    count(*) FILTER (NOT dropped AND has_weather AND has_gdp) AS matched,
    count(*) FILTER (NOT dropped AND NOT has_weather AND has_gdp) AS no_weather,
    count(*) FILTER (NOT dropped AND has_weather AND NOT has_gdp) AS no_gdp,
    count(*) FILTER (NOT dropped AND NOT has_weather AND NOT has_gdp) AS neither
FROM fates
GROUP BY source, item
