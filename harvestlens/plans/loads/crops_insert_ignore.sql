-- uses: harmonize_panels
SELECT country, year, item, production, 'stored' AS origin FROM crops
UNION ALL
SELECT country, year, item, value, 'download'
FROM harmonize_panels ANTI JOIN crops USING (country, year, item)
WHERE source = 'crops' AND country IS NOT NULL AND item IS NOT NULL
