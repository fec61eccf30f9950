-- uses: eligible_transactions, item_support
WITH cells AS (
    SELECT item, change, band, class, count(*) AS seen FROM eligible_transactions GROUP BY ALL
), patterns AS (
    SELECT item, change, band, sum(seen) AS pattern_rows FROM cells GROUP BY ALL
), classes AS (
    SELECT item, class, sum(seen) AS class_rows FROM cells GROUP BY ALL
), grid AS (
    SELECT *, pattern_rows * class_rows / transactions AS expected
    FROM patterns JOIN classes USING (item) JOIN item_support USING (item)
    LEFT JOIN cells USING (item, change, band, class)
)
SELECT item, sum(seen / transactions * ln(seen / expected)) AS mutual_information,
    sum(pow(coalesce(seen, 0) - expected, 2) / expected) AS chi_square,
    CAST((count(DISTINCT (change, band)) - 1) * (count(DISTINCT class) - 1) AS INTEGER) AS degrees
FROM grid
GROUP BY item
