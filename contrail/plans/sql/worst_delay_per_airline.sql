-- Rank-1 rows per airline by arrival delay, NULL and NaN last.
WITH r AS (
  SELECT airline, flight_number, origin_airport, destination_airport, (CASE WHEN isnan(arrival_delay) THEN NULL ELSE arrival_delay END) AS arrival_delay,
    rank() OVER (PARTITION BY airline ORDER BY (CASE WHEN isnan(arrival_delay) THEN NULL ELSE arrival_delay END) DESC NULLS LAST) AS rk
  FROM flights)
SELECT airline, flight_number, origin_airport, destination_airport, arrival_delay FROM r WHERE rk = 1
