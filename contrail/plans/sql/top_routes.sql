-- The ten busiest directional routes.
SELECT origin_airport, destination_airport, count(*) AS total_flights
FROM flights
GROUP BY origin_airport, destination_airport
ORDER BY total_flights DESC, origin_airport ASC NULLS LAST, destination_airport ASC NULLS LAST
LIMIT 10
