-- Yearly punctuality and cancellation scorecard per airline.
WITH g AS (
  SELECT airline, year, count(*) AS flights,
    count(*) FILTER (WHERE cancelled = 1) AS c,
    count(*) FILTER (WHERE cancelled = 0 AND diverted = 0) AS op,
    count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arrival_delay <= 15 AND NOT isnan(arrival_delay)) AS ot,
    round(sum(CASE WHEN cancelled = 0 AND diverted = 0 AND NOT isnan(arrival_delay) THEN CAST(arrival_delay AS DECIMAL(38, 10)) END)
          / count(CASE WHEN cancelled = 0 AND diverted = 0 AND NOT isnan(arrival_delay) THEN arrival_delay END), 2) AS avg_arr
  FROM flights WHERE airline IS NOT NULL AND year IS NOT NULL
  GROUP BY airline, year)
SELECT airline, year, flights, CAST(c AS BIGINT) AS cancelled_flights,
  (CASE WHEN flights = 0 THEN NULL ELSE CAST(((c * 20000 + flights) // (flights * 2)) AS DOUBLE) / 100 END) AS cancelled_pct,
  CAST(op AS BIGINT) AS operated, CAST(ot AS BIGINT) AS on_time,
  (CASE WHEN op = 0 THEN NULL ELSE CAST(((ot * 20000 + op) // (op * 2)) AS DOUBLE) / 100 END) AS on_time_pct,
  CAST(avg_arr AS DOUBLE) AS avg_arrival_delay
FROM g
