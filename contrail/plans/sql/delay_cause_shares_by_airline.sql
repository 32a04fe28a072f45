-- Cause minutes per airline and each cause's share.
WITH g AS (
  SELECT airline, coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(air_system_delay) THEN 0.0 ELSE air_system_delay END, 0.0) ELSE 0.0 END), 0.0) AS s_air_system_delay, coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(security_delay) THEN 0.0 ELSE security_delay END, 0.0) ELSE 0.0 END), 0.0) AS s_security_delay, coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(airline_delay) THEN 0.0 ELSE airline_delay END, 0.0) ELSE 0.0 END), 0.0) AS s_airline_delay, coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(late_aircraft_delay) THEN 0.0 ELSE late_aircraft_delay END, 0.0) ELSE 0.0 END), 0.0) AS s_late_aircraft_delay, coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(weather_delay) THEN 0.0 ELSE weather_delay END, 0.0) ELSE 0.0 END), 0.0) AS s_weather_delay
  FROM flights WHERE airline IS NOT NULL GROUP BY airline),
t AS (SELECT *, s_air_system_delay + s_security_delay + s_airline_delay + s_late_aircraft_delay + s_weather_delay AS total FROM g)
SELECT airline, total AS total_cause_minutes,
  (CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE round_even(CAST(s_air_system_delay AS DOUBLE) / CAST(total AS DOUBLE) * 100 * 100, 0) / 100 + 0.0 END) AS pct_air_system,
  (CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE round_even(CAST(s_security_delay AS DOUBLE) / CAST(total AS DOUBLE) * 100 * 100, 0) / 100 + 0.0 END) AS pct_security,
  (CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE round_even(CAST(s_airline_delay AS DOUBLE) / CAST(total AS DOUBLE) * 100 * 100, 0) / 100 + 0.0 END) AS pct_airline,
  (CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE round_even(CAST(s_late_aircraft_delay AS DOUBLE) / CAST(total AS DOUBLE) * 100 * 100, 0) / 100 + 0.0 END) AS pct_late_aircraft,
  (CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE round_even(CAST(s_weather_delay AS DOUBLE) / CAST(total AS DOUBLE) * 100 * 100, 0) / 100 + 0.0 END) AS pct_weather
FROM t
