-- Routes whose flights report more than one distance.
WITH v AS (
  SELECT origin_airport, destination_airport, (CASE WHEN isnan(distance) THEN NULL ELSE distance END) AS distance, count(*) AS cnt
  FROM flights
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND (CASE WHEN isnan(distance) THEN NULL ELSE distance END) IS NOT NULL
  GROUP BY 1, 2, 3),
m AS (
  SELECT *, row_number() OVER (PARTITION BY origin_airport, destination_airport ORDER BY cnt DESC, distance ASC) AS rk
  FROM v)
SELECT origin_airport, destination_airport,
  count(*) AS n_distances, min(distance) AS min_distance, max(distance) AS max_distance,
  max(CASE WHEN rk = 1 THEN distance END) AS modal_distance,
  CAST(sum(cnt) - max(CASE WHEN rk = 1 THEN cnt END) AS BIGINT) AS rows_off_mode
FROM m
GROUP BY origin_airport, destination_airport
HAVING count(*) >= 2
