-- Complete operated flights for the delay regression, NaN treated as missing.
WITH f AS (
  SELECT
    CASE WHEN isnan(CAST(arrival_delay AS DOUBLE)) THEN NULL ELSE CAST(arrival_delay AS DOUBLE) END AS arrival_delay,
    CASE WHEN isnan(CAST(departure_delay AS DOUBLE)) THEN NULL ELSE CAST(departure_delay AS DOUBLE) END AS departure_delay,
    CASE WHEN isnan(CAST(distance AS DOUBLE)) THEN NULL ELSE CAST(distance AS DOUBLE) END AS distance,
    CASE WHEN isnan(CAST(air_system_delay AS DOUBLE)) THEN NULL ELSE CAST(air_system_delay AS DOUBLE) END AS air_system_delay,
    CASE WHEN isnan(CAST(airline_delay AS DOUBLE)) THEN NULL ELSE CAST(airline_delay AS DOUBLE) END AS airline_delay,
    CASE WHEN isnan(CAST(weather_delay AS DOUBLE)) THEN NULL ELSE CAST(weather_delay AS DOUBLE) END AS weather_delay,
    CASE WHEN isnan(CAST(late_aircraft_delay AS DOUBLE)) THEN NULL ELSE CAST(late_aircraft_delay AS DOUBLE) END AS late_aircraft_delay,
    CASE WHEN isnan(CAST(security_delay AS DOUBLE)) THEN NULL ELSE CAST(security_delay AS DOUBLE) END AS security_delay
  FROM flights WHERE cancelled = 0 AND arrival_delay IS NOT NULL)
SELECT * FROM f WHERE arrival_delay IS NOT NULL AND departure_delay IS NOT NULL AND distance IS NOT NULL AND air_system_delay IS NOT NULL AND airline_delay IS NOT NULL AND weather_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL AND security_delay IS NOT NULL
