-- Flights per year and month against the same month a year earlier.
WITH g AS (
  SELECT year, month, count(*) AS total_flights
  FROM flights WHERE flight_number IS NOT NULL AND airline IS NOT NULL
  GROUP BY year, month)
SELECT a.year, a.month, a.total_flights, b.total_flights AS prior_year_flights,
  (CASE WHEN b.total_flights IS NULL OR b.total_flights = 0 THEN NULL ELSE CAST(CASE WHEN (a.total_flights - b.total_flights) < 0 THEN -1 ELSE 1 END * ((abs(CAST(a.total_flights - b.total_flights AS BIGINT)) * 20000 + CAST(b.total_flights AS BIGINT)) // (CAST(b.total_flights AS BIGINT) * 2)) AS DOUBLE) / 100 END) AS yoy_pct
FROM g a LEFT JOIN g b ON b.year = a.year - 1 AND b.month = a.month
