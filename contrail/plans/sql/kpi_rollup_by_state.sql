-- Flights, cancellations and mean arrival delay by origin state and airline, with subtotals.
WITH g AS (SELECT o.state AS origin_state, al.airline AS airline_name, f.cancelled, f.arrival_delay
FROM flights f
LEFT JOIN airlines al ON f.airline = al.iata_code
LEFT JOIN airports o ON f.origin_airport = o.iata_code
LEFT JOIN airports d ON f.destination_airport = d.iata_code)
SELECT CASE grouping(origin_state, airline_name) WHEN 0 THEN 'state_airline' WHEN 1 THEN 'state' ELSE 'total' END AS level,
  origin_state, airline_name,
  count(*) AS flights,
  CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled_flights,
  avg((CASE WHEN isnan(arrival_delay) THEN NULL ELSE arrival_delay END)) AS avg_arrival_delay
FROM g
GROUP BY ROLLUP (origin_state, airline_name)
