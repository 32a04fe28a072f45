-- Fewest flight legs from the busiest origin airport over routes flown at least once.
WITH RECURSIVE e AS (
  SELECT DISTINCT origin_airport AS src, destination_airport AS dst FROM flights
  WHERE cancelled = 0 AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL),
hub AS (
  SELECT origin_airport FROM flights WHERE origin_airport IS NOT NULL
  GROUP BY origin_airport ORDER BY count(*) DESC, origin_airport LIMIT 1),
r(airport, hops) AS (
  SELECT origin_airport, 0 FROM hub
  UNION
  SELECT e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.airport WHERE r.hops < 30)
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY airport
