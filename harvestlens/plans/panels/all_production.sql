-- Both production tables, tagged by source.
SELECT 'crops' AS source, country, year, item, production FROM crops
UNION ALL SELECT 'livestock', country, year, item, production FROM livestock
