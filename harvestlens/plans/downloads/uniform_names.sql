-- Each spelling after all clean-up rules and one alias step.
-- uses: country_spellings
WITH RECURSIVE rules AS (
    SELECT row_number() OVER (ORDER BY rule_order) AS step, regex, replacement FROM name_rules
), cleaned (spelling, step, name) AS (
    SELECT DISTINCT spelling, CAST(0 AS BIGINT), spelling
    FROM country_spellings WHERE spelling IS NOT NULL
    UNION ALL
    SELECT spelling, rules.step,
        regexp_replace(name, regex, replace(replacement, '\', '\\'), 'g')
    FROM cleaned JOIN rules ON rules.step = cleaned.step + 1
)
SELECT spelling,
    coalesce((SELECT min(country) FROM country_aliases WHERE alias = name), name) AS country
FROM cleaned
WHERE step = (SELECT count(*) FROM rules)
