SELECT country, measure, count(*) AS years,
    if(min(value) = max(value), 0, regr_slope(value, year)) AS slope,
    if(min(value) = max(value), NULL, corr(value, year)) AS correlation
FROM weather UNPIVOT (value FOR measure IN (tavg, prcp))
GROUP BY country, measure
HAVING count(*) >= 10
