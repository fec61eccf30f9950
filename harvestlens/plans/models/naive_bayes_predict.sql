-- uses: eligible_transactions, naive_bayes_fit
WITH scores AS (
    SELECT country, year, item, change, later.class, model.class AS candidate,
        min(log_prior) + sum(log_theta) AS score
    FROM eligible_transactions AS later JOIN naive_bayes_fit AS model USING (item)
    WHERE year > 2000 AND feature IN (band, if(change = 1, 'rise', 'fall'))
    GROUP BY ALL
)
SELECT country, year, item, change, class,
    first(candidate ORDER BY round(score, 9) DESC, candidate) AS prediction,
    exp(first(score ORDER BY round(score, 9) DESC, candidate)) / sum(exp(score)) AS probability
FROM scores
GROUP BY country, year, item, change, class
