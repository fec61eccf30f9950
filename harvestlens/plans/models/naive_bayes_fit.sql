-- uses: eligible_transactions
WITH counts AS (
    SELECT item, class, feature, count(*) AS class_rows,
        count(*) FILTER (feature IN (band, if(change = 1, 'rise', 'fall'))) AS feature_rows
    FROM (
        SELECT *, unnest(['fall', 'rise', 'dry', 'normal', 'wet', 'unknown']) AS feature
        FROM eligible_transactions WHERE year <= 2000
    )
    GROUP BY item, class, feature
)
SELECT *,
    ln((class_rows + 1) / (sum(class_rows) OVER model + count(*) OVER model)) AS log_prior,
    ln((feature_rows + 1) / (2 * class_rows + 6)) AS log_theta
FROM counts
WINDOW model AS (PARTITION BY item, feature)
