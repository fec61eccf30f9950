WITH RECURSIVE pointers AS (
    SELECT alias, min(country) AS target FROM country_aliases WHERE country <> alias GROUP BY alias
), walks (alias, name, visited) AS (
    SELECT DISTINCT alias, alias, CAST([] AS VARCHAR[]) FROM country_aliases
    UNION ALL
    SELECT walks.alias, target, list_append(visited, name)
    FROM walks JOIN pointers ON pointers.alias = name
    WHERE NOT list_contains(visited, name)
), endings AS (
    FROM walks WHERE name NOT IN (SELECT alias FROM pointers)
)
SELECT alias, name AS country, CAST(length(visited) AS INTEGER) AS hops, name IS NULL AS cyclic
FROM (SELECT DISTINCT alias FROM country_aliases) LEFT JOIN endings USING (alias)
