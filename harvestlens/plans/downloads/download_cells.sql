-- Every year cell of the three downloads, with its number if it has one.
WITH wide AS (
    SELECT 'crops' AS source, * FROM crops_raw
    UNION ALL SELECT 'livestock', * FROM livestock_raw
), cells AS (
    SELECT source, src_order, country, item, unit, element, name, cell
    FROM wide UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^y[0-9]{4}$')))
    UNION ALL
    SELECT 'gdp', src_order, country, NULL, NULL, NULL, name, cell
    FROM gdp_raw UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^y[0-9]{4}$')))
)
SELECT * EXCLUDE (name), CAST(right(name, 4) AS INTEGER) AS year,
    CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(cell AS DOUBLE))
         THEN TRY_CAST(cell AS DOUBLE) END AS number
FROM cells
