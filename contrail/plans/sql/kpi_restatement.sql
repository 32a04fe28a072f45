-- Flights and on-time share of each month 30 days after its end and now, and flights whose rows differ.
WITH d AS (SELECT DISTINCT *, epoch_us(loaded_at) <= epoch_us(make_date(year, month, 1) + INTERVAL 1 MONTH + INTERVAL 30 DAY) AS early FROM flights),
v AS (
  SELECT *, max(loaded_at) OVER w AS latest, max(CASE WHEN early THEN loaded_at END) OVER w AS before FROM d
  WINDOW w AS (PARTITION BY year, month, day, airline, flight_number, origin_airport, scheduled_departure)),
k AS (SELECT *, loaded_at = latest AS final, coalesce(loaded_at = before, false) AS first,
        coalesce(cancelled = 0 AND diverted = 0, false) AS flown,
        coalesce(arrival_delay <= 15 AND NOT isnan(arrival_delay), false) AS punctual FROM v),
s AS (
  SELECT year, month, day, airline, flight_number, origin_airport, scheduled_departure, bool_or(first) AS a, bool_or(final) AS b
  FROM k GROUP BY year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport,
    scheduled_departure, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_time, air_time, distance,
    wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason,
    air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay),
c AS (
  SELECT year, month, count(*) AS n FROM (
    SELECT DISTINCT year, month, day, airline, flight_number, origin_airport, scheduled_departure FROM s WHERE a <> b)
  GROUP BY year, month)
SELECT k.year, k.month, count(*) FILTER (first) AS flights_first, count(*) FILTER (final) AS flights_final,
  count(*) FILTER (first AND flown AND punctual) / nullif(count(*) FILTER (first AND flown), 0) AS on_time_first,
  count(*) FILTER (final AND flown AND punctual) / nullif(count(*) FILTER (final AND flown), 0) AS on_time_final,
  coalesce(any_value(c.n), 0) AS changed_flights
FROM k LEFT JOIN c ON k.year = c.year AND k.month = c.month GROUP BY k.year, k.month
