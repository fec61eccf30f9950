-- uses: download_cells
SELECT country, year, number AS amount FROM download_cells WHERE source = 'gdp'
