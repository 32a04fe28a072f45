-- The ten origins with the most weather-delay minutes.
SELECT origin_airport, sum((CASE WHEN isnan(weather_delay) THEN NULL ELSE weather_delay END)) AS total_weather_delay
FROM flights
WHERE (CASE WHEN isnan(weather_delay) THEN NULL ELSE weather_delay END) IS NOT NULL
GROUP BY origin_airport
ORDER BY total_weather_delay DESC, origin_airport ASC NULLS LAST
LIMIT 10
