-- uses: production_features, gdp_quintiles_known, precipitation_anomaly
WITH shocks AS (
    SELECT item, class, 1 - hit.production / base AS loss,
        (SELECT min(later.year) FROM production_features AS later
            WHERE later.source = hit.source AND later.country = hit.country
                AND later.item = hit.item AND later.year > hit.year AND later.production >= base
        ) - hit.year AS years
    FROM production_features AS hit
    JOIN (SELECT source, country, item, year + 1 AS year, production AS base
        FROM production_features) USING (source, country, item, year)
    JOIN gdp_quintiles_known USING (country, year)
    JOIN precipitation_anomaly AS rain USING (country, year)
    WHERE base > 0 AND hit.production < base AND abs(round(rain.zscore, 9)) > 1
)
SELECT item, class, count(*) AS shocks, avg(loss) AS mean_loss, count(years) AS recovered,
    avg(years) AS mean_years
FROM shocks GROUP BY ALL
