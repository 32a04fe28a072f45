-- Routes with diversions and their diverted share.
WITH g AS (
  SELECT origin_airport, destination_airport, count(*) AS flights,
    CAST(count(*) FILTER (WHERE diverted = 1) AS BIGINT) AS diverted_flights
  FROM flights WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
  GROUP BY 1, 2)
SELECT origin_airport, destination_airport, flights, diverted_flights,
  (CASE WHEN flights IS NULL OR flights = 0 THEN NULL ELSE CAST(CASE WHEN (diverted_flights) < 0 THEN -1 ELSE 1 END * ((abs(CAST(diverted_flights AS BIGINT)) * 20000 + CAST(flights AS BIGINT)) // (CAST(flights AS BIGINT) * 2)) AS DOUBLE) / 100 END) AS pct_diverted
FROM g WHERE diverted_flights > 0
