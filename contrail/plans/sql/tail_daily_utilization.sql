-- Legs, block minutes, airports and first departure per aircraft-day.
WITH f AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date FROM (
    SELECT DISTINCT * FROM flights WHERE tail_number IS NOT NULL AND cancelled = 0)),
a AS (
  SELECT tail_number, flight_date, origin_airport AS ap FROM f WHERE origin_airport IS NOT NULL
  UNION SELECT tail_number, flight_date, destination_airport FROM f WHERE destination_airport IS NOT NULL),
n AS (SELECT tail_number, flight_date, count(*) AS airports FROM a GROUP BY 1, 2),
g AS (
  SELECT tail_number, flight_date, count(*) AS legs,
    coalesce(sum(CASE WHEN isnan(elapsed_time) THEN NULL ELSE elapsed_time END), 0.0) AS block_minutes,
    min(scheduled_departure) AS first_departure
  FROM f GROUP BY 1, 2)
SELECT g.tail_number, g.flight_date, g.legs, g.block_minutes,
  CAST(coalesce(n.airports, 0) AS BIGINT) AS airports, g.first_departure
FROM g LEFT JOIN n ON g.tail_number = n.tail_number AND g.flight_date IS NOT DISTINCT FROM n.flight_date
