-- The five airlines with the highest cancelled percentage.
WITH g AS (
  SELECT airline, count(*) AS total_flights, CAST(coalesce(sum(cancelled), 0) AS BIGINT) AS total_cancelled
  FROM flights GROUP BY airline)
SELECT airline, total_flights, total_cancelled, (CASE WHEN total_flights IS NULL OR total_flights = 0 THEN NULL ELSE CAST(CASE WHEN (total_cancelled) < 0 THEN -1 ELSE 1 END * ((abs(CAST(total_cancelled AS BIGINT)) * 20000 + CAST(total_flights AS BIGINT)) // (CAST(total_flights AS BIGINT) * 2)) AS DOUBLE) / 100 END) AS pct_cancelled
FROM g
ORDER BY pct_cancelled DESC, airline ASC NULLS LAST
LIMIT 5
