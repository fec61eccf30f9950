-- uses: gdp_quintiles_known
SELECT now.year, past.class AS from_class, now.class AS to_class, count(*) AS countries,
    count(*) / sum(count(*)) OVER (PARTITION BY now.year, past.class) AS share
FROM gdp_quintiles_known AS now
JOIN gdp_quintiles_known AS past ON past.country = now.country AND past.year = now.year - 1
GROUP BY now.year, past.class, now.class
