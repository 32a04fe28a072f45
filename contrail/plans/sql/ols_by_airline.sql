-- Per-airline least squares of arrival delay on departure delay and distance (centered closed form).
WITH f AS (
  SELECT airline,
    CASE WHEN isnan(CAST(arrival_delay AS DOUBLE)) THEN NULL ELSE CAST(arrival_delay AS DOUBLE) END AS arrival_delay,
    CASE WHEN isnan(CAST(departure_delay AS DOUBLE)) THEN NULL ELSE CAST(departure_delay AS DOUBLE) END AS departure_delay,
    CASE WHEN isnan(CAST(distance AS DOUBLE)) THEN NULL ELSE CAST(distance AS DOUBLE) END AS distance,
    CASE WHEN isnan(CAST(air_system_delay AS DOUBLE)) THEN NULL ELSE CAST(air_system_delay AS DOUBLE) END AS air_system_delay,
    CASE WHEN isnan(CAST(airline_delay AS DOUBLE)) THEN NULL ELSE CAST(airline_delay AS DOUBLE) END AS airline_delay,
    CASE WHEN isnan(CAST(weather_delay AS DOUBLE)) THEN NULL ELSE CAST(weather_delay AS DOUBLE) END AS weather_delay,
    CASE WHEN isnan(CAST(late_aircraft_delay AS DOUBLE)) THEN NULL ELSE CAST(late_aircraft_delay AS DOUBLE) END AS late_aircraft_delay,
    CASE WHEN isnan(CAST(security_delay AS DOUBLE)) THEN NULL ELSE CAST(security_delay AS DOUBLE) END AS security_delay
  FROM flights WHERE airline IS NOT NULL AND cancelled = 0 AND arrival_delay IS NOT NULL),
c AS (SELECT * FROM f WHERE arrival_delay IS NOT NULL AND departure_delay IS NOT NULL AND distance IS NOT NULL AND air_system_delay IS NOT NULL AND airline_delay IS NOT NULL AND weather_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL AND security_delay IS NOT NULL),
g AS (
  SELECT airline, count(*) AS n,
    avg(departure_delay) AS m1, avg(distance) AS m2, avg(arrival_delay) AS my,
    var_pop(departure_delay) AS v1, var_pop(distance) AS v2, var_pop(arrival_delay) AS vy,
    covar_pop(departure_delay, distance) AS c12, covar_pop(departure_delay, arrival_delay) AS c1y,
    covar_pop(distance, arrival_delay) AS c2y
  FROM c GROUP BY airline),
s AS (
  SELECT *, v1 * v2 - c12 * c12 AS det,
    n >= 3 AND v1 * v2 > 0 AND v1 * v2 - c12 * c12 > 1e-12 * v1 * v2 AS ok
  FROM g),
b AS (
  SELECT *, (c1y * v2 - c2y * c12) / det AS b1, (c2y * v1 - c1y * c12) / det AS b2 FROM s)
SELECT airline, n,
  CASE WHEN ok THEN my - b1 * m1 - b2 * m2 END AS intercept,
  CASE WHEN ok THEN b1 END AS coef_departure_delay,
  CASE WHEN ok THEN b2 END AS coef_distance,
  CASE WHEN ok AND vy > 0 THEN (b1 * c1y + b2 * c2y) / vy END AS r2
FROM b
