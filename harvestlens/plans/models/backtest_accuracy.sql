-- uses: eligible_transactions, naive_bayes_predict
WITH sides AS (
    SELECT item, count(*) FILTER (year <= 2000) AS train_rows,
        count(*) FILTER (year > 2000) AS test_rows
    FROM eligible_transactions GROUP BY item
), majorities AS (
    SELECT item, class AS majority FROM eligible_transactions WHERE year <= 2000
    GROUP BY item, class
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, class) = 1
), shares AS (
    SELECT item, avg(CAST(class = prediction AS INTEGER)) AS accuracy,
        avg(CAST(class = majority AS INTEGER)) AS majority_accuracy
    FROM naive_bayes_predict JOIN majorities USING (item) GROUP BY item
)
SELECT * FROM sides LEFT JOIN shares USING (item)
