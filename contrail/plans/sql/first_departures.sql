-- First five scheduled departures of every airport-day.
WITH r AS (
  SELECT year, month, day, origin_airport, flight_number, airline, destination_airport, scheduled_departure,
    CAST(row_number() OVER (PARTITION BY year, month, day, origin_airport
      ORDER BY scheduled_departure ASC NULLS LAST, flight_number ASC NULLS LAST,
               airline ASC NULLS LAST, destination_airport ASC NULLS LAST) AS INTEGER) AS rn
  FROM flights)
SELECT year, month, day, origin_airport, rn, flight_number, airline, destination_airport, scheduled_departure
FROM r WHERE rn <= 5
