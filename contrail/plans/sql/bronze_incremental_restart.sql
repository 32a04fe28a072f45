-- Every accepted delivered line once, as the streamed ingest appends it.
WITH h AS (
  SELECT file_name,
    string_split(lower(CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END), ',') AS header
  FROM (SELECT file_name, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t FROM flight_files WHERE line_number = 1)),
b AS (
  SELECT file_name, line_number, line, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t FROM flight_files WHERE line_number > 1),
j AS (
  SELECT b.file_name, b.line_number, b.line, string_split(b.t, ',') AS fields, h.header
  FROM b LEFT JOIN h USING (file_name)
  WHERE trim(b.t) <> ''),
r AS (
  SELECT file_name, line_number, line, coalesce(len(fields) = len(header), false) AS count_ok,
    CASE WHEN fields[list_position(header, 'year')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'year')] END AS r_year,
    CASE WHEN fields[list_position(header, 'month')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'month')] END AS r_month,
    CASE WHEN fields[list_position(header, 'day')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'day')] END AS r_day,
    CASE WHEN fields[list_position(header, 'day_of_week')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'day_of_week')] END AS r_day_of_week,
    CASE WHEN fields[list_position(header, 'airline')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'airline')] END AS r_airline,
    CASE WHEN fields[list_position(header, 'flight_number')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'flight_number')] END AS r_flight_number,
    CASE WHEN fields[list_position(header, 'tail_number')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'tail_number')] END AS r_tail_number,
    CASE WHEN fields[list_position(header, 'origin_airport')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'origin_airport')] END AS r_origin_airport,
    CASE WHEN fields[list_position(header, 'destination_airport')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'destination_airport')] END AS r_destination_airport,
    CASE WHEN fields[list_position(header, 'scheduled_departure')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'scheduled_departure')] END AS r_scheduled_departure,
    CASE WHEN fields[list_position(header, 'departure_time')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'departure_time')] END AS r_departure_time,
    CASE WHEN fields[list_position(header, 'departure_delay')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'departure_delay')] END AS r_departure_delay,
    CASE WHEN fields[list_position(header, 'taxi_out')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'taxi_out')] END AS r_taxi_out,
    CASE WHEN fields[list_position(header, 'wheels_off')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'wheels_off')] END AS r_wheels_off,
    CASE WHEN fields[list_position(header, 'scheduled_time')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'scheduled_time')] END AS r_scheduled_time,
    CASE WHEN fields[list_position(header, 'elapsed_time')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'elapsed_time')] END AS r_elapsed_time,
    CASE WHEN fields[list_position(header, 'air_time')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'air_time')] END AS r_air_time,
    CASE WHEN fields[list_position(header, 'distance')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'distance')] END AS r_distance,
    CASE WHEN fields[list_position(header, 'wheels_on')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'wheels_on')] END AS r_wheels_on,
    CASE WHEN fields[list_position(header, 'taxi_in')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'taxi_in')] END AS r_taxi_in,
    CASE WHEN fields[list_position(header, 'scheduled_arrival')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'scheduled_arrival')] END AS r_scheduled_arrival,
    CASE WHEN fields[list_position(header, 'arrival_time')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'arrival_time')] END AS r_arrival_time,
    CASE WHEN fields[list_position(header, 'arrival_delay')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'arrival_delay')] END AS r_arrival_delay,
    CASE WHEN fields[list_position(header, 'diverted')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'diverted')] END AS r_diverted,
    CASE WHEN fields[list_position(header, 'cancelled')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'cancelled')] END AS r_cancelled,
    CASE WHEN fields[list_position(header, 'cancellation_reason')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'cancellation_reason')] END AS r_cancellation_reason,
    CASE WHEN fields[list_position(header, 'air_system_delay')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'air_system_delay')] END AS r_air_system_delay,
    CASE WHEN fields[list_position(header, 'security_delay')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'security_delay')] END AS r_security_delay,
    CASE WHEN fields[list_position(header, 'airline_delay')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'airline_delay')] END AS r_airline_delay,
    CASE WHEN fields[list_position(header, 'late_aircraft_delay')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'late_aircraft_delay')] END AS r_late_aircraft_delay,
    CASE WHEN fields[list_position(header, 'weather_delay')] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fields[list_position(header, 'weather_delay')] END AS r_weather_delay
  FROM j),
p AS (
  SELECT file_name, line_number, line,
    CASE WHEN NOT count_ok THEN 'field_count' WHEN (r_year IS NOT NULL AND NOT coalesce((TRY_CAST(r_year AS DOUBLE) = floor(TRY_CAST(r_year AS DOUBLE)) AND TRY_CAST(r_year AS DOUBLE) BETWEEN -2147483648 AND 2147483647), false)) OR (r_month IS NOT NULL AND NOT coalesce((TRY_CAST(r_month AS DOUBLE) = floor(TRY_CAST(r_month AS DOUBLE)) AND TRY_CAST(r_month AS DOUBLE) BETWEEN -2147483648 AND 2147483647), false)) OR (r_day IS NOT NULL AND NOT coalesce((TRY_CAST(r_day AS DOUBLE) = floor(TRY_CAST(r_day AS DOUBLE)) AND TRY_CAST(r_day AS DOUBLE) BETWEEN -2147483648 AND 2147483647), false)) OR (r_day_of_week IS NOT NULL AND NOT coalesce((TRY_CAST(r_day_of_week AS DOUBLE) = floor(TRY_CAST(r_day_of_week AS DOUBLE)) AND TRY_CAST(r_day_of_week AS DOUBLE) BETWEEN -2147483648 AND 2147483647), false)) OR (r_flight_number IS NOT NULL AND NOT coalesce((TRY_CAST(r_flight_number AS DOUBLE) = floor(TRY_CAST(r_flight_number AS DOUBLE)) AND TRY_CAST(r_flight_number AS DOUBLE) BETWEEN -2147483648 AND 2147483647), false)) OR (r_scheduled_departure IS NOT NULL AND NOT coalesce((TRY_CAST(r_scheduled_departure AS DOUBLE) = floor(TRY_CAST(r_scheduled_departure AS DOUBLE)) AND TRY_CAST(r_scheduled_departure AS DOUBLE) BETWEEN -2147483648 AND 2147483647), false)) OR (r_departure_time IS NOT NULL AND TRY_CAST(r_departure_time AS DOUBLE) IS NULL) OR (r_departure_delay IS NOT NULL AND TRY_CAST(r_departure_delay AS DOUBLE) IS NULL) OR (r_taxi_out IS NOT NULL AND TRY_CAST(r_taxi_out AS DOUBLE) IS NULL) OR (r_wheels_off IS NOT NULL AND TRY_CAST(r_wheels_off AS DOUBLE) IS NULL) OR (r_scheduled_time IS NOT NULL AND TRY_CAST(r_scheduled_time AS DOUBLE) IS NULL) OR (r_elapsed_time IS NOT NULL AND TRY_CAST(r_elapsed_time AS DOUBLE) IS NULL) OR (r_air_time IS NOT NULL AND TRY_CAST(r_air_time AS DOUBLE) IS NULL) OR (r_distance IS NOT NULL AND TRY_CAST(r_distance AS DOUBLE) IS NULL) OR (r_wheels_on IS NOT NULL AND TRY_CAST(r_wheels_on AS DOUBLE) IS NULL) OR (r_taxi_in IS NOT NULL AND TRY_CAST(r_taxi_in AS DOUBLE) IS NULL) OR (r_scheduled_arrival IS NOT NULL AND NOT coalesce((TRY_CAST(r_scheduled_arrival AS DOUBLE) = floor(TRY_CAST(r_scheduled_arrival AS DOUBLE)) AND TRY_CAST(r_scheduled_arrival AS DOUBLE) BETWEEN -2147483648 AND 2147483647), false)) OR (r_arrival_time IS NOT NULL AND TRY_CAST(r_arrival_time AS DOUBLE) IS NULL) OR (r_arrival_delay IS NOT NULL AND TRY_CAST(r_arrival_delay AS DOUBLE) IS NULL) OR (r_diverted IS NOT NULL AND NOT coalesce((TRY_CAST(r_diverted AS DOUBLE) = floor(TRY_CAST(r_diverted AS DOUBLE)) AND TRY_CAST(r_diverted AS DOUBLE) BETWEEN -2147483648 AND 2147483647), false)) OR (r_cancelled IS NOT NULL AND NOT coalesce((TRY_CAST(r_cancelled AS DOUBLE) = floor(TRY_CAST(r_cancelled AS DOUBLE)) AND TRY_CAST(r_cancelled AS DOUBLE) BETWEEN -2147483648 AND 2147483647), false)) OR (r_air_system_delay IS NOT NULL AND TRY_CAST(r_air_system_delay AS DOUBLE) IS NULL) OR (r_security_delay IS NOT NULL AND TRY_CAST(r_security_delay AS DOUBLE) IS NULL) OR (r_airline_delay IS NOT NULL AND TRY_CAST(r_airline_delay AS DOUBLE) IS NULL) OR (r_late_aircraft_delay IS NOT NULL AND TRY_CAST(r_late_aircraft_delay AS DOUBLE) IS NULL) OR (r_weather_delay IS NOT NULL AND TRY_CAST(r_weather_delay AS DOUBLE) IS NULL) THEN 'bad_value' END AS reason,
    CASE WHEN (TRY_CAST(r_year AS DOUBLE) = floor(TRY_CAST(r_year AS DOUBLE)) AND TRY_CAST(r_year AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(r_year AS DOUBLE) AS INTEGER) END AS year,
    CASE WHEN (TRY_CAST(r_month AS DOUBLE) = floor(TRY_CAST(r_month AS DOUBLE)) AND TRY_CAST(r_month AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(r_month AS DOUBLE) AS INTEGER) END AS month,
    CASE WHEN (TRY_CAST(r_day AS DOUBLE) = floor(TRY_CAST(r_day AS DOUBLE)) AND TRY_CAST(r_day AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(r_day AS DOUBLE) AS INTEGER) END AS day,
    CASE WHEN (TRY_CAST(r_day_of_week AS DOUBLE) = floor(TRY_CAST(r_day_of_week AS DOUBLE)) AND TRY_CAST(r_day_of_week AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(r_day_of_week AS DOUBLE) AS INTEGER) END AS day_of_week,
    r_airline AS airline,
    CASE WHEN (TRY_CAST(r_flight_number AS DOUBLE) = floor(TRY_CAST(r_flight_number AS DOUBLE)) AND TRY_CAST(r_flight_number AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(r_flight_number AS DOUBLE) AS INTEGER) END AS flight_number,
    r_tail_number AS tail_number,
    r_origin_airport AS origin_airport,
    r_destination_airport AS destination_airport,
    CASE WHEN (TRY_CAST(r_scheduled_departure AS DOUBLE) = floor(TRY_CAST(r_scheduled_departure AS DOUBLE)) AND TRY_CAST(r_scheduled_departure AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(r_scheduled_departure AS DOUBLE) AS INTEGER) END AS scheduled_departure,
    TRY_CAST(r_departure_time AS DOUBLE) AS departure_time,
    TRY_CAST(r_departure_delay AS DOUBLE) AS departure_delay,
    TRY_CAST(r_taxi_out AS DOUBLE) AS taxi_out,
    TRY_CAST(r_wheels_off AS DOUBLE) AS wheels_off,
    TRY_CAST(r_scheduled_time AS DOUBLE) AS scheduled_time,
    TRY_CAST(r_elapsed_time AS DOUBLE) AS elapsed_time,
    TRY_CAST(r_air_time AS DOUBLE) AS air_time,
    TRY_CAST(r_distance AS DOUBLE) AS distance,
    TRY_CAST(r_wheels_on AS DOUBLE) AS wheels_on,
    TRY_CAST(r_taxi_in AS DOUBLE) AS taxi_in,
    CASE WHEN (TRY_CAST(r_scheduled_arrival AS DOUBLE) = floor(TRY_CAST(r_scheduled_arrival AS DOUBLE)) AND TRY_CAST(r_scheduled_arrival AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(r_scheduled_arrival AS DOUBLE) AS INTEGER) END AS scheduled_arrival,
    TRY_CAST(r_arrival_time AS DOUBLE) AS arrival_time,
    TRY_CAST(r_arrival_delay AS DOUBLE) AS arrival_delay,
    CASE WHEN (TRY_CAST(r_diverted AS DOUBLE) = floor(TRY_CAST(r_diverted AS DOUBLE)) AND TRY_CAST(r_diverted AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(r_diverted AS DOUBLE) AS INTEGER) END AS diverted,
    CASE WHEN (TRY_CAST(r_cancelled AS DOUBLE) = floor(TRY_CAST(r_cancelled AS DOUBLE)) AND TRY_CAST(r_cancelled AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(r_cancelled AS DOUBLE) AS INTEGER) END AS cancelled,
    r_cancellation_reason AS cancellation_reason,
    TRY_CAST(r_air_system_delay AS DOUBLE) AS air_system_delay,
    TRY_CAST(r_security_delay AS DOUBLE) AS security_delay,
    TRY_CAST(r_airline_delay AS DOUBLE) AS airline_delay,
    TRY_CAST(r_late_aircraft_delay AS DOUBLE) AS late_aircraft_delay,
    TRY_CAST(r_weather_delay AS DOUBLE) AS weather_delay
  FROM r)
SELECT file_name, line_number, year, month, day, airline, flight_number, origin_airport, destination_airport, departure_delay, arrival_delay, cancelled FROM p WHERE reason IS NULL
