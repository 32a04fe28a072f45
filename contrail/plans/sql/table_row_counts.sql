-- Row count of every source table.
SELECT 'flights' AS table_name, count(*) AS row_count FROM flights
UNION ALL SELECT 'airlines', count(*) FROM airlines
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'flight_files', count(*) FROM flight_files
