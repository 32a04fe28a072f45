-- The load-gating quality report: one row per table, check and column.
SELECT table_name, check_name, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
SELECT 'flights' AS table_name, 'not_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS violations FROM flights
UNION ALL
SELECT 'airlines', 'not_empty', NULL, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM airlines
UNION ALL
SELECT 'airports', 'not_empty', NULL, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM airports
UNION ALL
SELECT 'flights', 'required_column', 'airline', 0
UNION ALL
SELECT 'flights', 'required_column', 'origin_airport', 0
UNION ALL
SELECT 'flights', 'required_column', 'destination_airport', 0
UNION ALL
SELECT 'flights', 'required_column', 'flight_number', 0
UNION ALL
SELECT 'airlines', 'required_column', 'iata_code', 0
UNION ALL
SELECT 'airlines', 'required_column', 'airline', 0
UNION ALL
SELECT 'airports', 'required_column', 'iata_code', 0
UNION ALL
SELECT 'airports', 'required_column', 'airport', 0
UNION ALL
SELECT 'airports', 'required_column', 'city', 0
UNION ALL
SELECT 'airports', 'required_column', 'state', 0
UNION ALL
SELECT 'airlines', 'not_null', 'iata_code', count(*) FILTER (WHERE iata_code IS NULL) FROM airlines
UNION ALL
SELECT 'airlines', 'not_null', 'airline', count(*) FILTER (WHERE airline IS NULL) FROM airlines
UNION ALL
SELECT 'airports', 'not_null', 'iata_code', count(*) FILTER (WHERE iata_code IS NULL) FROM airports
UNION ALL
SELECT 'airports', 'not_null', 'airport', count(*) FILTER (WHERE airport IS NULL) FROM airports
UNION ALL
SELECT 'airlines', 'unique_key', 'iata_code', coalesce(sum(n), 0) FROM (SELECT iata_code, count(*) AS n FROM airlines WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) > 1)
UNION ALL
SELECT 'airports', 'unique_key', 'iata_code', coalesce(sum(n), 0) FROM (SELECT iata_code, count(*) AS n FROM airports WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) > 1)
UNION ALL
SELECT 'flights', 'foreign_key', 'airline', count(*) FILTER (WHERE airline IS NOT NULL AND airline NOT IN (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL)) FROM flights
UNION ALL
SELECT 'flights', 'foreign_key', 'origin_airport', count(*) FILTER (WHERE origin_airport IS NOT NULL AND origin_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL)) FROM flights
UNION ALL
SELECT 'flights', 'foreign_key', 'destination_airport', count(*) FILTER (WHERE destination_airport IS NOT NULL AND destination_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL)) FROM flights
UNION ALL
SELECT 'airlines', 'max_length', 'iata_code', count(*) FILTER (WHERE length(iata_code) > 2) FROM airlines
UNION ALL
SELECT 'airlines', 'max_length', 'airline', count(*) FILTER (WHERE length(airline) > 100) FROM airlines
UNION ALL
SELECT 'airports', 'max_length', 'iata_code', count(*) FILTER (WHERE length(iata_code) > 5) FROM airports
UNION ALL
SELECT 'airports', 'max_length', 'airport', count(*) FILTER (WHERE length(airport) > 200) FROM airports
UNION ALL
SELECT 'airports', 'max_length', 'city', count(*) FILTER (WHERE length(city) > 100) FROM airports
UNION ALL
SELECT 'airports', 'max_length', 'state', count(*) FILTER (WHERE length(state) > 2) FROM airports
UNION ALL
SELECT 'airports', 'max_length', 'country', count(*) FILTER (WHERE length(country) > 50) FROM airports
UNION ALL
SELECT 'flights', 'max_length', 'airline', count(*) FILTER (WHERE length(airline) > 2) FROM flights
UNION ALL
SELECT 'flights', 'max_length', 'tail_number', count(*) FILTER (WHERE length(tail_number) > 10) FROM flights
UNION ALL
SELECT 'flights', 'max_length', 'origin_airport', count(*) FILTER (WHERE length(origin_airport) > 5) FROM flights
UNION ALL
SELECT 'flights', 'max_length', 'destination_airport', count(*) FILTER (WHERE length(destination_airport) > 5) FROM flights
UNION ALL
SELECT 'flights', 'small_int', 'year', count(*) FILTER (WHERE year < -32768 OR year > 32767) FROM flights
UNION ALL
SELECT 'flights', 'small_int', 'month', count(*) FILTER (WHERE month < -32768 OR month > 32767) FROM flights
UNION ALL
SELECT 'flights', 'small_int', 'day', count(*) FILTER (WHERE day < -32768 OR day > 32767) FROM flights
UNION ALL
SELECT 'flights', 'small_int', 'day_of_week', count(*) FILTER (WHERE day_of_week < -32768 OR day_of_week > 32767) FROM flights
UNION ALL
SELECT 'flights', 'small_int', 'diverted', count(*) FILTER (WHERE diverted < -32768 OR diverted > 32767) FROM flights
UNION ALL
SELECT 'flights', 'small_int', 'cancelled', count(*) FILTER (WHERE cancelled < -32768 OR cancelled > 32767) FROM flights
)
