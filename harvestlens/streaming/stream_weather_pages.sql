-- uses: weather_ingest
SELECT * FROM weather_ingest
