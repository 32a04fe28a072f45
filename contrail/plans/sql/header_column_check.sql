-- Per delivered file: header width, missing needed columns, order, data lines.
WITH f AS (
  SELECT file_name,
    max(CASE WHEN line_number = 1 THEN line END) AS h,
    count(*) FILTER (WHERE line_number > 1 AND trim(CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END) <> '') AS data_lines
  FROM flight_files GROUP BY file_name),
s AS (
  SELECT file_name, data_lines,
    string_split(lower(CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END), ',') AS header
  FROM (SELECT file_name, data_lines, CASE WHEN ends_with(h, chr(13)) THEN substr(h, 1, length(h) - 1) ELSE h END AS t FROM f)),
p AS (
  SELECT *, list_filter(list_transform(header, lambda x: list_position(['year', 'month', 'day', 'day_of_week', 'airline', 'flight_number', 'tail_number', 'origin_airport', 'destination_airport', 'scheduled_departure', 'departure_time', 'departure_delay', 'taxi_out', 'wheels_off', 'scheduled_time', 'elapsed_time', 'air_time', 'distance', 'wheels_on', 'taxi_in', 'scheduled_arrival', 'arrival_time', 'arrival_delay', 'diverted', 'cancelled', 'cancellation_reason', 'air_system_delay', 'security_delay', 'airline_delay', 'late_aircraft_delay', 'weather_delay'], x)), lambda q: q > 0) AS pos FROM s)
SELECT file_name, CAST(len(header) AS INTEGER) AS n_columns,
  list_sort(list_filter(['airline', 'origin_airport', 'destination_airport', 'flight_number'], lambda x: NOT list_contains(header, x))) AS missing_required,
  list_sort(list_filter(['year', 'month', 'day', 'airline', 'flight_number', 'origin_airport', 'destination_airport', 'departure_delay', 'arrival_delay', 'cancelled', 'air_system_delay', 'security_delay', 'airline_delay', 'late_aircraft_delay', 'weather_delay'], lambda x: NOT list_contains(header, x))) AS missing_for_kpis,
  pos <> list_sort(pos) AS reordered,
  CAST(data_lines AS BIGINT) AS data_lines
FROM p
