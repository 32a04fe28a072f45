-- Latest version of every flight identity, exact copies collapsed.
WITH m AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY year, month, day, airline, flight_number, origin_airport, scheduled_departure) AS latest
  FROM flights)
SELECT DISTINCT year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport,
  destination_airport, scheduled_departure, departure_time, departure_delay, taxi_out, wheels_off,
  scheduled_time, elapsed_time, air_time, distance, wheels_on, taxi_in, scheduled_arrival, arrival_time,
  arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay,
  late_aircraft_delay, weather_delay, source_file, loaded_at
FROM m WHERE loaded_at IS NOT DISTINCT FROM latest
