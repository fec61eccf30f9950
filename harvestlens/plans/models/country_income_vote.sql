-- uses: naive_bayes_predict
WITH counted AS (
    SELECT country, year, prediction AS candidate, count(DISTINCT item) AS n, min(class) AS lowest
    FROM naive_bayes_predict GROUP BY ALL
)
SELECT country, year, first(candidate ORDER BY n DESC, candidate) AS prediction, max(n) AS votes,
    CAST(sum(n) AS BIGINT) AS total_votes, min(lowest) AS class
FROM counted
GROUP BY country, year
