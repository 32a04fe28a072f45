-- Mergeable per-file, per-day KPI counts and sums.
SELECT source_file, year, month, day,
  CAST(count(flight_number) AS BIGINT) AS n_flights,
  CAST(count(*) FILTER (WHERE (departure_delay > 0 AND NOT isnan(departure_delay))) AS BIGINT) AS n_delayed,
  CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS n_cancelled,
  CAST(count(flight_number) FILTER (WHERE cancelled IS DISTINCT FROM 1) AS BIGINT) AS n_nc,
  coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(departure_delay) THEN 0.0 ELSE departure_delay END, 0.0) ELSE 0.0 END), 0.0) AS sum_departure_delay_nc,
  coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(arrival_delay) THEN 0.0 ELSE arrival_delay END, 0.0) ELSE 0.0 END), 0.0) AS sum_arrival_delay_nc
FROM flights
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY source_file, year, month, day
