-- Daily KPIs: counts, and mean delays over non-cancelled flights (missing delays add 0).
WITH g AS (
  SELECT year, month, day,
    count(flight_number) AS n_flights,
    count(*) FILTER (WHERE (departure_delay > 0 AND NOT isnan(departure_delay))) AS n_delayed,
    count(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
    count(flight_number) FILTER (WHERE cancelled IS DISTINCT FROM 1) AS n_nc,
    coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(departure_delay) THEN 0.0 ELSE departure_delay END, 0.0) ELSE 0.0 END), 0.0) AS s_dep,
    coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(arrival_delay) THEN 0.0 ELSE arrival_delay END, 0.0) ELSE 0.0 END), 0.0) AS s_arr
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  GROUP BY year, month, day)
SELECT year, month, day,
  CAST(n_flights AS BIGINT) AS total_flights,
  CAST(n_delayed AS BIGINT) AS total_delayed,
  CAST(n_cancelled AS BIGINT) AS total_cancelled,
  (CASE WHEN coalesce(n_nc, 0) = 0 THEN 0.0 ELSE round_even(CAST(s_dep AS DOUBLE) / CAST(n_nc AS DOUBLE) * 100, 0) / 100 + 0.0 END) AS avg_departure_delay,
  (CASE WHEN coalesce(n_nc, 0) = 0 THEN 0.0 ELSE round_even(CAST(s_arr AS DOUBLE) / CAST(n_nc AS DOUBLE) * 100, 0) / 100 + 0.0 END) AS avg_arrival_delay
FROM g
