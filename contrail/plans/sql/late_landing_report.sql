-- Late-landed and correction rows per flight month.
WITH f AS (
  SELECT year, month, loaded_at, source_file,
    (epoch_us(loaded_at) - CAST(date_diff('day', DATE '1970-01-01', TRY_CAST(printf('%04d-%02d-%02d', year, month, 1) AS DATE) + INTERVAL 1 MONTH) AS BIGINT) * 86400000000)
      / 86400000000.0 AS lag_days
  FROM flights)
SELECT year, month, count(*) AS rows,
  CAST(count(*) FILTER (WHERE lag_days > 30) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE source_file LIKE '%\_fix.csv' ESCAPE '\') AS BIGINT) AS correction_rows,
  max(lag_days) AS max_lag_days, max(loaded_at) AS last_loaded_at
FROM f GROUP BY year, month
