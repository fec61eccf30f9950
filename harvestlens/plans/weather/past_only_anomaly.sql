SELECT now.country, now.year, count(past.prcp) AS baseline_years,
    CASE WHEN baseline_years >= 10 AND min(past.prcp) < max(past.prcp)
         THEN (now.prcp - avg(past.prcp)) / stddev_pop(past.prcp) END AS zscore
FROM weather AS now
LEFT JOIN weather AS past
    ON past.country = now.country AND past.year BETWEEN now.year - 30 AND now.year - 1
GROUP BY now.country, now.year, now.prcp
