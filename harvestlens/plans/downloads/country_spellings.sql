-- The country of every row of every source, as spelled there.
SELECT 'crops' AS source, country AS spelling FROM crops_raw
UNION ALL SELECT 'livestock', country FROM livestock_raw
UNION ALL SELECT 'gdp', country FROM gdp_raw
UNION ALL SELECT 'weather', country FROM location_codes
