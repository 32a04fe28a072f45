-- Punctuality and cancellations by scheduled departure hour.
WITH g AS (
  SELECT CAST(scheduled_departure // 100 AS INTEGER) AS hour,
    count(*) AS flights,
    CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled_flights,
    CAST(count(*) FILTER (WHERE (cancelled = 0 AND diverted = 0)) AS BIGINT) AS operated,
    CAST(count(*) FILTER (WHERE (cancelled = 0 AND diverted = 0) AND (arrival_delay <= 15 AND NOT isnan(arrival_delay))) AS BIGINT) AS on_time,
    avg(CASE WHEN (cancelled = 0 AND diverted = 0) THEN (CASE WHEN isnan(departure_delay) THEN NULL ELSE departure_delay END) END) AS avg_departure_delay
  FROM flights WHERE scheduled_departure IS NOT NULL
  GROUP BY 1)
SELECT hour, flights, cancelled_flights, operated, on_time,
  (CASE WHEN coalesce(operated, 0) = 0 THEN NULL ELSE round_even(CAST(on_time AS DOUBLE) / CAST(operated AS DOUBLE) * 100 * 100, 0) / 100 + 0.0 END) AS on_time_pct, avg_departure_delay
FROM g
