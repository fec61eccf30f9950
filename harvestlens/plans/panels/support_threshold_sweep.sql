-- uses: training_transactions
WITH items AS (
    SELECT item, count(*) AS item_rows, count(DISTINCT country) AS countries,
        max(class_rows) / count(*) AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY item, class) AS class_rows
          FROM training_transactions)
    WHERE item IS NOT NULL
    GROUP BY item
), limits AS (
    SELECT *, unnest([1, 250, 500, 1000, 2000]) AS min_transactions
    FROM (SELECT unnest([1, 10, 25, 50, 100]) AS min_countries)
)
SELECT min_countries, min_transactions, count(item) AS item_count,
    CAST(coalesce(sum(item_rows), 0) AS BIGINT) AS transactions,
    max(share) AS best_share, avg(share) AS mean_share
FROM limits LEFT JOIN items ON countries >= min_countries AND item_rows >= min_transactions
GROUP BY min_countries, min_transactions
