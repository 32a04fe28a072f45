-- Dimension keys that are NULL or occur on two or more rows.
WITH k AS (
  SELECT 'airlines' AS table_name, iata_code AS key_value FROM airlines
  UNION ALL SELECT 'airports', iata_code FROM airports)
SELECT table_name, key_value, count(*) AS occurrences
FROM k GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) >= 2
