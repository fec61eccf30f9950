SELECT DISTINCT country FROM weather
