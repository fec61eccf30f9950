-- uses: all_production
SELECT source, country, item, count(*) AS years,
    if(min(production) = max(production), 0, regr_slope(production, year)) AS slope,
    if(min(production) = max(production), NULL, pow(corr(production, year), 2)) AS r_squared
FROM all_production
WHERE country IS NOT NULL AND item IS NOT NULL AND production IS NOT NULL
GROUP BY source, country, item
HAVING count(*) >= 10
