-- uses: requested_readings
SELECT country, code, station, date,
    avg(value) FILTER (datatype = 'TAVG') AS tavg,
    avg(value) FILTER (datatype = 'PRCP') AS prcp
FROM requested_readings
GROUP BY ALL
