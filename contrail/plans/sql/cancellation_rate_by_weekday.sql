-- Cancelled share per day of week, per reason and over all reasons.
WITH d AS (
  SELECT day_of_week, count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) AS c
  FROM flights GROUP BY day_of_week),
r AS (
  SELECT day_of_week, cancellation_reason AS reason, count(*) AS c
  FROM flights WHERE cancelled = 1 AND cancellation_reason IS NOT NULL
  GROUP BY day_of_week, cancellation_reason),
u AS (
  SELECT day_of_week, 'ALL' AS reason, flights, c FROM d
  UNION ALL
  SELECT r.day_of_week, r.reason, d.flights, r.c FROM r JOIN d USING (day_of_week))
SELECT day_of_week, reason, CAST(flights AS BIGINT) AS flights, CAST(c AS BIGINT) AS cancelled_flights,
  (CASE WHEN flights IS NULL OR flights = 0 THEN NULL ELSE CAST(CASE WHEN (c) < 0 THEN -1 ELSE 1 END * ((abs(CAST(c AS BIGINT)) * 20000 + CAST(flights AS BIGINT)) // (CAST(flights AS BIGINT) * 2)) AS DOUBLE) / 100 END) AS pct
FROM u
