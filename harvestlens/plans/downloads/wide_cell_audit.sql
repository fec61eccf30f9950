-- uses: download_cells
SELECT source, year,
    count(number) AS numeric_cells,
    count(*) FILTER (coalesce(trim(cell, ' '), '') IN ('', '..')) AS missing_cells,
    count(*) - numeric_cells - missing_cells AS invalid_cells,
    count(*) FILTER (number < 0) AS negative_cells
FROM download_cells
GROUP BY source, year
