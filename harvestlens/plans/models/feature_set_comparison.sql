-- uses: eligible_transactions, item_support
WITH cells AS (
    SELECT item, year <= 2000 AS training, class, change, band, count(*) AS n
    FROM eligible_transactions GROUP BY ALL
), evidence AS (
    SELECT item, test.class, test.change, test.band, test.n, train.class AS candidate,
        sum(train.n) AS seen,
        sum(if(train.change = test.change, train.n, 0)) + 1 AS by_change,
        sum(if(train.band = test.band, train.n, 0)) + 1 AS by_band,
        sum(if(train.change = test.change AND train.band = test.band, train.n, 0)) + 1 AS by_pair
    FROM cells AS test JOIN cells AS train USING (item)
    WHERE train.training AND NOT test.training
    GROUP BY ALL
), sets AS (
    SELECT item, unnest(['change', 'rain', 'both', 'crossed']) AS feature_set FROM item_support
), scores AS (
    SELECT *, ln((seen + 1) / sum(seen + 1) OVER cell) + CASE feature_set
        WHEN 'change' THEN ln(by_change / (seen + 2))
        WHEN 'rain' THEN ln(by_band / (seen + 4))
        WHEN 'both' THEN ln(by_change / (2 * seen + 6)) + ln(by_band / (2 * seen + 6))
        ELSE ln(by_pair / (seen + 8)) END AS score
    FROM evidence JOIN sets USING (item)
    WINDOW cell AS (PARTITION BY item, feature_set, class, change, band)
), decided AS (
    SELECT item, feature_set, class, n,
        first(candidate ORDER BY round(score, 9) DESC, candidate) AS prediction
    FROM scores GROUP BY item, feature_set, class, change, band, n
)
SELECT item, feature_set, sum(if(prediction = class, n, 0)) / sum(n) AS accuracy
FROM sets LEFT JOIN decided USING (item, feature_set)
GROUP BY item, feature_set
