-- Airlines ranked by on-time percentage within each month of each year.
WITH g AS (
  SELECT year, month, airline,
    count(flight_number) FILTER (WHERE cancelled IS DISTINCT FROM 1) AS n_nc,
    count(*) FILTER (WHERE cancelled IS DISTINCT FROM 1 AND (arrival_delay <= 15 AND NOT isnan(arrival_delay))) AS n_on_time
  FROM flights WHERE airline IS NOT NULL
  GROUP BY year, month, airline),
p AS (SELECT year, month, airline, (CASE WHEN coalesce(n_nc, 0) = 0 THEN 0.0 ELSE round_even(CAST(n_on_time AS DOUBLE) / CAST(n_nc AS DOUBLE) * 100 * 100, 0) / 100 + 0.0 END) AS on_time_pct FROM g)
SELECT year, month, airline, on_time_pct,
  CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY on_time_pct DESC) AS INTEGER) AS rank
FROM p
