-- uses: eligible_transactions
WITH earlier AS (
    SELECT *, coalesce(sum(zscore) OVER peers, 0) / (count(zscore) OVER peers + 1) AS mean
    FROM eligible_transactions
    WHERE year <= 2000
    WINDOW peers AS (PARTITION BY item, class)
), models AS (
    SELECT item, class AS candidate, count(*) AS n, sum(change) AS rises, min(mean) AS centre,
        (coalesce(sum(pow(zscore - mean, 2)), 0) + 1) / (count(zscore) + 1) AS variance,
        ln((count(*) + 1) / sum(count(*) + 1) OVER (PARTITION BY item)) AS log_prior
    FROM earlier GROUP BY item, class
), scores AS (
    SELECT *, log_prior + ln((if(change = 1, rises, n - rises) + 1) / (n + 2))
        - coalesce(ln(2 * pi() * variance) + pow(zscore - centre, 2) / variance, 0) / 2 AS score
    FROM eligible_transactions LEFT JOIN models USING (item)
), decided AS (
    SELECT item, year, class,
        first(candidate ORDER BY round(score, 9) DESC, candidate) AS prediction
    FROM scores GROUP BY country, year, item, change, class
)
SELECT item, count(*) FILTER (year > 2000) AS test_rows,
    avg(CAST(prediction = class AS INTEGER)) FILTER (year > 2000) AS accuracy
FROM decided
GROUP BY item
