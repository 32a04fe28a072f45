-- Each airline's share of the flights on every route it serves.
WITH g AS (
  SELECT origin_airport, destination_airport, airline, count(*) AS flights
  FROM flights
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND airline IS NOT NULL
  GROUP BY origin_airport, destination_airport, airline),
r AS (SELECT *, CAST(sum(flights) OVER (PARTITION BY origin_airport, destination_airport) AS BIGINT) AS route_flights FROM g)
SELECT origin_airport, destination_airport, airline, flights, route_flights,
  (CASE WHEN route_flights IS NULL OR route_flights = 0 THEN NULL ELSE CAST(CASE WHEN (flights) < 0 THEN -1 ELSE 1 END * ((abs(CAST(flights AS BIGINT)) * 20000 + CAST(route_flights AS BIGINT)) // (CAST(route_flights AS BIGINT) * 2)) AS DOUBLE) / 100 END) AS share_pct
FROM r
