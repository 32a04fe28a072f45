-- One row per distinct 31-column flight record, with its earliest landing.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_departure, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_time, air_time, distance, wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay ORDER BY loaded_at, source_file) AS rn
  FROM flights)
SELECT year, month, day, airline, flight_number, origin_airport, destination_airport,
  scheduled_departure, arrival_delay, source_file, loaded_at
FROM r WHERE rn = 1
