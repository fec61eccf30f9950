WITH readings AS (
    SELECT DISTINCT code, station, date, datatype, value
    FROM station_readings
    WHERE datatype IN ('TAVG', 'PRCP') AND value IS NOT NULL
), centred AS (
    SELECT *, median(value) OVER (PARTITION BY code, station, datatype) AS median FROM readings
)
SELECT *, (value - median) / nullif(median(abs(value - median)) OVER series, 0) AS score
FROM centred
WINDOW series AS (PARTITION BY code, station, datatype)
QUALIFY count(*) OVER series >= 10 AND round(abs(score), 6) > 10
