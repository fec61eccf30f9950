SELECT country, code, station, date, CAST(year(date) AS INTEGER) AS year, datatype, value
FROM station_readings JOIN location_codes USING (code)
WHERE datatype IN ('TAVG', 'PRCP')
    AND date BETWEEN TIMESTAMP '1961-01-01' AND TIMESTAMP '2017-01-01'
