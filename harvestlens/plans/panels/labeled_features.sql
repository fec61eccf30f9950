-- uses: banded_transactions
SELECT country, year, item, change, class AS label,
    CAST([change] AS DOUBLE[]) AS coded_features,
    CAST([change = 0, change = 1, band = 'dry', band = 'normal', band = 'wet', band = 'unknown']
        AS DOUBLE[]) AS features
FROM banded_transactions
