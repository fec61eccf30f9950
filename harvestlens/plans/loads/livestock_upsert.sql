-- uses: harmonize_panels
WITH incoming AS (
    FROM harmonize_panels
    WHERE source = 'livestock' AND country IS NOT NULL AND item IS NOT NULL AND value IS NOT NULL
), merged AS (
    SELECT country, year, item, coalesce(value, production) AS figure,
        CASE WHEN livestock.year IS NULL THEN 'inserted'
             WHEN value IS NOT NULL AND value IS DISTINCT FROM production THEN 'updated'
             ELSE 'kept' END AS action
    FROM livestock FULL JOIN incoming USING (country, year, item)
)
SELECT country, year, item, figure AS production,
    if(lag(figure) OVER (PARTITION BY country, item ORDER BY year) <= figure, 1, 0) AS change,
    action
FROM merged
