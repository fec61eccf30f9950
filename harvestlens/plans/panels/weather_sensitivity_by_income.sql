-- uses: banded_transactions
SELECT item, class, band, count(*) AS transactions, count(*) FILTER (change = 0) AS falls,
    falls / transactions AS fall_rate
FROM banded_transactions
WHERE item IS NOT NULL
GROUP BY item, class, band
