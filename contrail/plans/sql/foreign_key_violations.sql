-- Flight codes with no exactly equal dimension code, and how often each is used.
WITH u AS (
  SELECT 'airline' AS column_name, airline AS value FROM flights
  UNION ALL SELECT 'origin_airport', origin_airport FROM flights
  UNION ALL SELECT 'destination_airport', destination_airport FROM flights)
SELECT column_name, value, count(*) AS violations
FROM u
WHERE value IS NOT NULL
  AND NOT (column_name = 'airline' AND value IN (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL))
  AND NOT (column_name <> 'airline' AND value IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL))
GROUP BY column_name, value
