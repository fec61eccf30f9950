-- uses: naive_bayes_predict
SELECT item, class, prediction, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY item, class) AS class_share,
    count(*) / sum(count(*)) OVER (PARTITION BY item, prediction) AS prediction_share
FROM naive_bayes_predict
GROUP BY item, class, prediction
