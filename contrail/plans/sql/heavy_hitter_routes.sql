-- Routes carrying at least one percent of all flights.
WITH c AS (SELECT origin_airport, destination_airport, count(*) AS approx_flights FROM flights GROUP BY 1, 2)
SELECT origin_airport, destination_airport, approx_flights
FROM c WHERE approx_flights >= 0.01 * (SELECT count(*) FROM flights)
