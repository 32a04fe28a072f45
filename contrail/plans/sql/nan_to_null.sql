-- Flights with stored NaN replaced by NULL.
SELECT year, month, day, airline, flight_number, source_file, loaded_at, CASE WHEN isnan(departure_delay) THEN NULL ELSE departure_delay END AS departure_delay, CASE WHEN isnan(arrival_delay) THEN NULL ELSE arrival_delay END AS arrival_delay, CASE WHEN isnan(taxi_out) THEN NULL ELSE taxi_out END AS taxi_out, CASE WHEN isnan(air_time) THEN NULL ELSE air_time END AS air_time FROM flights
