-- Connections of 30 to 180 minutes between an airline's flights on one day, and those with under 30 left.
WITH m AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY year, month, day, airline, flight_number, origin_airport, scheduled_departure) AS latest
  FROM flights),
f AS (SELECT DISTINCT * FROM m WHERE loaded_at IS NOT DISTINCT FROM latest),
t AS (
  SELECT *, scheduled_arrival // 100 * 60 + scheduled_arrival % 100 AS arr, scheduled_departure // 100 * 60 + scheduled_departure % 100 AS dep
  FROM f WHERE cancelled = 0 AND diverted = 0),
c AS (
  SELECT o.origin_airport AS airport, o.airline, o.dep - i.arr + o.departure_delay - i.arrival_delay AS remaining
  FROM t i JOIN t o ON i.year = o.year AND i.month = o.month AND i.day = o.day AND i.airline = o.airline
    AND i.destination_airport = o.origin_airport AND i.arr > i.dep AND o.dep - i.arr BETWEEN 30 AND 180
  WHERE NOT isnan(i.arrival_delay) AND NOT isnan(o.departure_delay))
SELECT airport, airline, count(*) AS connections, count(*) FILTER (remaining < 30) AS missed,
  count(*) FILTER (remaining < 30) / count(*) AS missed_share
FROM c GROUP BY airport, airline
