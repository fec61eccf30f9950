-- uses: eligible_transactions
WITH cells AS (
    SELECT item, country, class, change, band, count(*) AS n
    FROM eligible_transactions GROUP BY ALL
), evidence AS (
    SELECT item, test.country, test.class, test.change, test.band, test.n,
        train.class AS candidate, sum(train.n) AS seen,
        sum(if(train.change = test.change, train.n, 0)) + 1 AS by_change,
        sum(if(train.band = test.band, train.n, 0)) + 1 AS by_band
    FROM cells AS test JOIN cells AS train USING (item)
    WHERE train.country <> test.country
    GROUP BY ALL
), scores AS (
    SELECT *, ln((seen + 1) / sum(seen + 1) OVER (PARTITION BY item, country, class, change, band))
        + ln(by_change / (2 * seen + 6)) + ln(by_band / (2 * seen + 6)) AS score
    FROM evidence
), decided AS (
    SELECT item, country, class, n,
        first(candidate ORDER BY round(score, 9) DESC, candidate) AS prediction
    FROM scores GROUP BY item, country, class, change, band, n
)
SELECT item, CAST(sum(n) AS BIGINT) AS transactions,
    CAST(sum(if(prediction = class, n, 0)) AS BIGINT) AS correct, correct / transactions AS accuracy
FROM decided
GROUP BY item
