-- Rows with and without each looked-up Gold name.
WITH g AS (SELECT al.airline AS airline_name, o.airport AS origin_airport_name,
  d.airport AS destination_airport_name
FROM flights f
LEFT JOIN airlines al ON f.airline = al.iata_code
LEFT JOIN airports o ON f.origin_airport = o.iata_code
LEFT JOIN airports d ON f.destination_airport = d.iata_code)
SELECT 'airline_name' AS column_name, count(airline_name) AS non_null, count(*) - count(airline_name) AS missing, count(airline_name) > 0 AS passed FROM g
UNION ALL
SELECT 'origin_airport_name', count(origin_airport_name), count(*) - count(origin_airport_name), count(origin_airport_name) > 0 FROM g
UNION ALL
SELECT 'destination_airport_name', count(destination_airport_name), count(*) - count(destination_airport_name), count(destination_airport_name) > 0 FROM g
