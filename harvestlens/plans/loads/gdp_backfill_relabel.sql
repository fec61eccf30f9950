-- uses: gdp_offers
WITH labelled AS (
    SELECT country, year, amount IS NULL AND offered IS NOT NULL AS took_offer,
        ntile(5) OVER (PARTITION BY year
            ORDER BY amount NULLS FIRST, country NULLS FIRST) AS class_before,
        ntile(5) OVER (PARTITION BY year
            ORDER BY coalesce(amount, offered) NULLS FIRST, country NULLS FIRST) AS class_after
    FROM gdp LEFT JOIN gdp_offers USING (country, year)
)
SELECT country, year, CAST(min(class_before) AS INTEGER) AS old_class,
    CAST(min(class_after) AS INTEGER) AS new_class, bool_or(took_offer) AS filled
FROM labelled
WHERE country IS NOT NULL
GROUP BY country, year
HAVING filled OR old_class <> new_class
