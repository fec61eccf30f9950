-- uses: country_spellings, uniform_names
SELECT source, spelling, country, count(*) AS row_count,
    CAST(count(DISTINCT source) OVER (PARTITION BY country) AS INTEGER) AS sources
FROM country_spellings JOIN uniform_names USING (spelling)
GROUP BY source, spelling, country
