-- uses: weather_ingest, country_year_weather
SELECT 'stored' AS batch, country, year, tavg, prcp FROM weather
UNION ALL SELECT 'pages', * FROM weather_ingest
UNION ALL SELECT 'feed', * FROM country_year_weather
