-- uses: uniform_feed_weather
SELECT *, 'feed' AS origin FROM uniform_feed_weather
UNION ALL
SELECT country, year, tavg, prcp, 'stored'
FROM weather ANTI JOIN uniform_feed_weather USING (country)
