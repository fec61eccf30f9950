-- Every production row with its rise-or-fall flag.
-- uses: all_production
SELECT *,
    if(lag(production) OVER (PARTITION BY source, country, item ORDER BY year) <= production, 1, 0)
        AS change
FROM all_production
