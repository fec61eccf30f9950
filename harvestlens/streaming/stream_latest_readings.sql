SELECT code, station, date, datatype, value, reported_at
FROM station_readings
QUALIFY row_number() OVER (
    PARTITION BY code, station, date, datatype ORDER BY reported_at DESC, value DESC NULLS LAST) = 1
