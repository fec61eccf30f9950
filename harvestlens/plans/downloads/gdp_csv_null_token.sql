SELECT nullif(nullif(country, ''), '..') AS country, year, amount FROM gdp
