-- uses: eligible_transactions
WITH effects AS (
    SELECT item,
        avg(1 - change) FILTER (class <= 2 AND band IN ('dry', 'wet'))
            - avg(1 - change) FILTER (class <= 2 AND band = 'normal') AS poor_effect,
        avg(1 - change) FILTER (class >= 4 AND band IN ('dry', 'wet'))
            - avg(1 - change) FILTER (class >= 4 AND band = 'normal') AS rich_effect,
        poor_effect - rich_effect AS gap
    FROM eligible_transactions
    GROUP BY item
)
SELECT *, CAST(row_number() OVER (ORDER BY round(gap, 9) DESC NULLS LAST, item) AS INTEGER) AS rank
FROM effects
