-- The training rows with their rainfall band.
-- uses: training_transactions
SELECT *,
    CASE WHEN zscore IS NULL THEN 'unknown'
         WHEN round(zscore, 9) < -1 THEN 'dry'
         WHEN round(zscore, 9) > 1 THEN 'wet'
         ELSE 'normal' END AS band
FROM training_transactions
