-- Length and small-integer bound violations per checked column.
SELECT table_name, column_name, CAST(limit_value AS INTEGER) AS limit_value, violations, max_seen FROM (
SELECT 'airlines' AS table_name, 'iata_code' AS column_name, 2 AS limit_value, CAST(count(*) FILTER (WHERE length(iata_code) > 2) AS BIGINT) AS violations, CAST(max(length(iata_code)) AS BIGINT) AS max_seen FROM airlines
UNION ALL
SELECT 'airlines' AS table_name, 'airline' AS column_name, 100 AS limit_value, CAST(count(*) FILTER (WHERE length(airline) > 100) AS BIGINT) AS violations, CAST(max(length(airline)) AS BIGINT) AS max_seen FROM airlines
UNION ALL
SELECT 'airports' AS table_name, 'iata_code' AS column_name, 5 AS limit_value, CAST(count(*) FILTER (WHERE length(iata_code) > 5) AS BIGINT) AS violations, CAST(max(length(iata_code)) AS BIGINT) AS max_seen FROM airports
UNION ALL
SELECT 'airports' AS table_name, 'airport' AS column_name, 200 AS limit_value, CAST(count(*) FILTER (WHERE length(airport) > 200) AS BIGINT) AS violations, CAST(max(length(airport)) AS BIGINT) AS max_seen FROM airports
UNION ALL
SELECT 'airports' AS table_name, 'city' AS column_name, 100 AS limit_value, CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) AS violations, CAST(max(length(city)) AS BIGINT) AS max_seen FROM airports
UNION ALL
SELECT 'airports' AS table_name, 'state' AS column_name, 2 AS limit_value, CAST(count(*) FILTER (WHERE length(state) > 2) AS BIGINT) AS violations, CAST(max(length(state)) AS BIGINT) AS max_seen FROM airports
UNION ALL
SELECT 'airports' AS table_name, 'country' AS column_name, 50 AS limit_value, CAST(count(*) FILTER (WHERE length(country) > 50) AS BIGINT) AS violations, CAST(max(length(country)) AS BIGINT) AS max_seen FROM airports
UNION ALL
SELECT 'flights' AS table_name, 'airline' AS column_name, 2 AS limit_value, CAST(count(*) FILTER (WHERE length(airline) > 2) AS BIGINT) AS violations, CAST(max(length(airline)) AS BIGINT) AS max_seen FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'tail_number' AS column_name, 10 AS limit_value, CAST(count(*) FILTER (WHERE length(tail_number) > 10) AS BIGINT) AS violations, CAST(max(length(tail_number)) AS BIGINT) AS max_seen FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'origin_airport' AS column_name, 5 AS limit_value, CAST(count(*) FILTER (WHERE length(origin_airport) > 5) AS BIGINT) AS violations, CAST(max(length(origin_airport)) AS BIGINT) AS max_seen FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'destination_airport' AS column_name, 5 AS limit_value, CAST(count(*) FILTER (WHERE length(destination_airport) > 5) AS BIGINT) AS violations, CAST(max(length(destination_airport)) AS BIGINT) AS max_seen FROM flights
UNION ALL
SELECT 'flights', 'year', 32767, CAST(count(*) FILTER (WHERE year < -32768 OR year > 32767) AS BIGINT), CAST(max(abs(CAST(year AS BIGINT))) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'month', 32767, CAST(count(*) FILTER (WHERE month < -32768 OR month > 32767) AS BIGINT), CAST(max(abs(CAST(month AS BIGINT))) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'day', 32767, CAST(count(*) FILTER (WHERE day < -32768 OR day > 32767) AS BIGINT), CAST(max(abs(CAST(day AS BIGINT))) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'day_of_week', 32767, CAST(count(*) FILTER (WHERE day_of_week < -32768 OR day_of_week > 32767) AS BIGINT), CAST(max(abs(CAST(day_of_week AS BIGINT))) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'diverted', 32767, CAST(count(*) FILTER (WHERE diverted < -32768 OR diverted > 32767) AS BIGINT), CAST(max(abs(CAST(diverted AS BIGINT))) AS BIGINT) FROM flights
UNION ALL
SELECT 'flights', 'cancelled', 32767, CAST(count(*) FILTER (WHERE cancelled < -32768 OR cancelled > 32767) AS BIGINT), CAST(max(abs(CAST(cancelled AS BIGINT))) AS BIGINT) FROM flights
)
