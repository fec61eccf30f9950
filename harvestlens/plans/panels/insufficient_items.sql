-- uses: item_universe, training_transactions
SELECT item, count(country) AS transactions, count(DISTINCT country) AS countries
FROM item_universe LEFT JOIN training_transactions USING (item)
GROUP BY item
HAVING countries < 50 OR transactions < 1000
