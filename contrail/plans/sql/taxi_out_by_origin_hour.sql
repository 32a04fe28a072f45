-- Mean and longest taxi-out of operated departures per origin airport and scheduled hour.
WITH f AS (
  SELECT origin_airport, CAST(scheduled_departure // 100 AS INTEGER) AS hour,
    CASE WHEN isnan(taxi_out) THEN NULL ELSE taxi_out END AS t
  FROM flights
  WHERE origin_airport IS NOT NULL AND scheduled_departure IS NOT NULL AND cancelled = 0)
SELECT origin_airport, hour, count(*) AS departures, count(t) AS with_taxi_out,
  CAST(round(sum(CAST(t AS DECIMAL(38, 10))) / count(t), 2) AS DOUBLE) AS avg_taxi_out,
  max(t) AS max_taxi_out
FROM f GROUP BY origin_airport, hour
