-- Every flight with airline and airport names (left joins).
SELECT f.year, f.month, f.day, f.origin_airport,
  o.airport AS origin_airport_name, o.city AS origin_city, o.state AS origin_state,
  f.destination_airport, d.airport AS destination_airport_name, al.airline AS airline_name,
  f.departure_delay, f.arrival_delay, f.cancelled, f.cancellation_reason, f.distance,
  f.air_system_delay, f.airline_delay, f.weather_delay, f.late_aircraft_delay, f.security_delay
FROM flights f
LEFT JOIN airlines al ON f.airline = al.iata_code
LEFT JOIN airports o ON f.origin_airport = o.iata_code
LEFT JOIN airports d ON f.destination_airport = d.iata_code
