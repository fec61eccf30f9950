-- Each station's mean rainfall reading per calendar year.
SELECT code, station, CAST(year(date) AS INTEGER) AS year, avg(value) AS figure
FROM station_readings
WHERE datatype = 'PRCP' AND value IS NOT NULL
GROUP BY ALL
