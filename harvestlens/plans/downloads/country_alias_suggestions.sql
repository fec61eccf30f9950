-- DuckDB measures edit distance in bytes, so each pair is first rewritten with one byte for each
-- of its distinct characters.
-- uses: country_name_audit
WITH names AS (
    SELECT country, string_split(lower(country), '') AS letters,
        bool_or(source = 'weather') AS known
    FROM country_name_audit GROUP BY country
), pairs AS (
    SELECT odd.country, listed.country AS suggestion, odd.letters AS a, listed.letters AS b,
        list_distinct(odd.letters || listed.letters) AS alphabet
    FROM names AS odd
    JOIN names AS listed ON abs(length(odd.letters) - length(listed.letters)) <= 2
    WHERE listed.known AND NOT odd.known
), measured AS (
    SELECT country, suggestion, CAST(levenshtein(
        array_to_string([chr(list_position(alphabet, x)) FOR x IN a IF x <> ''], ''),
        array_to_string([chr(list_position(alphabet, x)) FOR x IN b IF x <> ''], '')
    ) AS INTEGER) AS distance
    FROM pairs
)
SELECT names.country, suggestion, distance
FROM names LEFT JOIN (FROM measured WHERE distance <= 2) USING (country)
WHERE NOT known
QUALIFY row_number() OVER (PARTITION BY names.country ORDER BY distance, suggestion) = 1
