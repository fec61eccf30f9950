-- uses: download_cells, uniform_names
SELECT source, names.country, year, item, number AS value
FROM download_cells AS cells
LEFT JOIN uniform_names AS names ON names.spelling = cells.country
WHERE source = 'gdp' OR element = 'Production'
QUALIFY names.country IS NULL OR item IS NULL
    OR row_number() OVER (PARTITION BY source, names.country, year, item ORDER BY src_order) = 1
