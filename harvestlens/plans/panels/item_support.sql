-- uses: training_transactions
SELECT item, count(*) AS transactions, count(DISTINCT country) AS countries
FROM training_transactions
WHERE item IS NOT NULL
GROUP BY item
HAVING countries >= 50 AND transactions >= 1000
