-- Monthly KPIs per airline, years pooled.
WITH g AS (
  SELECT month, airline,
    count(flight_number) AS n_flights,
    count(*) FILTER (WHERE (departure_delay > 0 AND NOT isnan(departure_delay))) AS n_delayed,
    count(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
    count(flight_number) FILTER (WHERE cancelled IS DISTINCT FROM 1) AS n_nc,
    coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(arrival_delay) THEN 0.0 ELSE arrival_delay END, 0.0) ELSE 0.0 END), 0.0) AS s_arr,
    count(*) FILTER (WHERE cancelled IS DISTINCT FROM 1 AND (arrival_delay <= 15 AND NOT isnan(arrival_delay))) AS n_on_time
  FROM flights
  WHERE month IS NOT NULL AND airline IS NOT NULL
  GROUP BY month, airline)
SELECT month, airline,
  CAST(n_flights AS BIGINT) AS total_flights,
  CAST(n_delayed AS BIGINT) AS total_delayed,
  CAST(n_cancelled AS BIGINT) AS total_cancelled,
  (CASE WHEN coalesce(n_nc, 0) = 0 THEN 0.0 ELSE round_even(CAST(s_arr AS DOUBLE) / CAST(n_nc AS DOUBLE) * 100, 0) / 100 + 0.0 END) AS avg_arrival_delay,
  (CASE WHEN coalesce(n_nc, 0) = 0 THEN 0.0 ELSE round_even(CAST(n_on_time AS DOUBLE) / CAST(n_nc AS DOUBLE) * 100 * 100, 0) / 100 + 0.0 END) AS on_time_pct
FROM g
