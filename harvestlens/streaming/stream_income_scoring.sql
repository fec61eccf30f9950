-- uses: naive_bayes_predict
SELECT item, year, count(*) AS scored, count(*) FILTER (prediction = class) AS correct,
    correct / scored AS accuracy
FROM naive_bayes_predict
GROUP BY item, year
