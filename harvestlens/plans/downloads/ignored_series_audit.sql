-- uses: download_cells
WITH rivals AS (
    SELECT *, min(src_order) OVER (PARTITION BY source, country, item) AS winner_order
    FROM download_cells
    WHERE element = 'Production' AND country IS NOT NULL AND item IS NOT NULL
)
SELECT loser.source, loser.src_order, loser.country, loser.item, loser.winner_order,
    loser.unit IS NOT DISTINCT FROM winner.unit AS same_unit,
    CAST(count(*) FILTER (loser.number <> winner.number) AS INTEGER) AS conflicting_years,
    CAST(count(loser.number) FILTER (winner.number IS NULL) AS INTEGER) AS lost_years
FROM rivals AS loser
JOIN rivals AS winner
    ON winner.source = loser.source
    AND winner.src_order = loser.winner_order
    AND winner.year = loser.year
WHERE loser.src_order > loser.winner_order
GROUP BY ALL
