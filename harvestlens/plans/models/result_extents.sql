-- uses: item_support
SELECT count(*) AS item_count,
    min(transactions) AS min_transactions, max(transactions) AS max_transactions,
    min(countries) AS min_countries, max(countries) AS max_countries,
    min(transactions) / max(transactions) AS min_share,
    max(transactions) / max(transactions) AS max_share
FROM item_support
