-- uses: download_cells
SELECT country, year, item, number AS production
FROM download_cells
WHERE source = 'crops' AND element = 'Production'
QUALIFY country IS NULL OR item IS NULL
    OR row_number() OVER (PARTITION BY country, year, item ORDER BY src_order) = 1
