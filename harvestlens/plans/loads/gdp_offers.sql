-- The first known amount that the GDP download has for each country and year.
-- uses: download_cells, uniform_names
SELECT names.country, year, arg_min(number, src_order) AS offered
FROM download_cells AS cells JOIN uniform_names AS names ON spelling = cells.country
WHERE source = 'gdp' AND number IS NOT NULL
GROUP BY ALL
