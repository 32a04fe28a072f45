-- Trailing seven-day on-time percentage per airline.
WITH d AS (
  SELECT airline, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date,
    count(*) FILTER (WHERE (cancelled = 0 AND diverted = 0)) AS op, count(*) FILTER (WHERE (cancelled = 0 AND diverted = 0) AND (arrival_delay <= 15 AND NOT isnan(arrival_delay))) AS ot
  FROM flights WHERE airline IS NOT NULL AND TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL
  GROUP BY 1, 2),
w AS (
  SELECT airline, flight_date,
    CAST(sum(op) OVER win AS BIGINT) AS operated_7d, CAST(sum(ot) OVER win AS BIGINT) AS on_time_7d
  FROM d
  WINDOW win AS (PARTITION BY airline ORDER BY flight_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))
SELECT airline, flight_date, operated_7d, on_time_7d, (CASE WHEN coalesce(operated_7d, 0) = 0 THEN NULL ELSE round_even(CAST(on_time_7d AS DOUBLE) / CAST(operated_7d AS DOUBLE) * 100 * 100, 0) / 100 + 0.0 END) AS on_time_pct_7d
FROM w
