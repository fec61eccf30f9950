-- The studied production rows with their flag and z-score.
-- uses: all_production, production_changes, changed_territories
WITH histories AS (
    SELECT source, country, item, avg(production) AS mean,
        if(min(production) = max(production), 0, stddev_pop(production)) AS stddev
    FROM all_production GROUP BY ALL
)
SELECT *, (production - mean) / nullif(stddev, 0) AS zscore
FROM production_changes LEFT JOIN histories USING (source, country, item)
WHERE source = 'livestock' OR country NOT IN (FROM changed_territories)
