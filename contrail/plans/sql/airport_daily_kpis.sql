-- Departure KPIs per origin airport and day.
WITH g AS (
  SELECT origin_airport, year, month, day,
    count(flight_number) AS n_flights,
    count(*) FILTER (WHERE (departure_delay > 0 AND NOT isnan(departure_delay))) AS n_delayed,
    count(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
    count(flight_number) FILTER (WHERE cancelled IS DISTINCT FROM 1) AS n_nc,
    coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(departure_delay) THEN 0.0 ELSE departure_delay END, 0.0) ELSE 0.0 END), 0.0) AS s_dep,
    coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(weather_delay) THEN 0.0 ELSE weather_delay END, 0.0) ELSE 0.0 END), 0.0) AS s_weather,
    coalesce(sum(CASE WHEN cancelled IS DISTINCT FROM 1 THEN coalesce(CASE WHEN isnan(air_system_delay) THEN 0.0 ELSE air_system_delay END, 0.0) + coalesce(CASE WHEN isnan(security_delay) THEN 0.0 ELSE security_delay END, 0.0) + coalesce(CASE WHEN isnan(airline_delay) THEN 0.0 ELSE airline_delay END, 0.0) + coalesce(CASE WHEN isnan(late_aircraft_delay) THEN 0.0 ELSE late_aircraft_delay END, 0.0) + coalesce(CASE WHEN isnan(weather_delay) THEN 0.0 ELSE weather_delay END, 0.0) END), 0.0) AS s_causes
  FROM flights
  WHERE origin_airport IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  GROUP BY origin_airport, year, month, day)
SELECT origin_airport, year, month, day,
  CAST(n_flights AS BIGINT) AS total_departures,
  CAST(n_delayed AS BIGINT) AS total_delayed,
  CAST(n_cancelled AS BIGINT) AS total_cancelled,
  (CASE WHEN coalesce(n_nc, 0) = 0 THEN 0.0 ELSE round_even(CAST(s_dep AS DOUBLE) / CAST(n_nc AS DOUBLE) * 100, 0) / 100 + 0.0 END) AS avg_departure_delay,
  (CASE WHEN coalesce(s_causes, 0) = 0 THEN 0.0 ELSE round_even(CAST(s_weather AS DOUBLE) / CAST(s_causes AS DOUBLE) * 100 * 100, 0) / 100 + 0.0 END) AS pct_weather_delay
FROM g
