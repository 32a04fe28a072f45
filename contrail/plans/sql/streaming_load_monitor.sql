-- Rows landed per UTC day and kind of delivery.
SELECT time_bucket(INTERVAL 1 DAY, loaded_at) AS window_start,
  CASE WHEN source_file LIKE '%\_fix.csv' ESCAPE '\' THEN 'fix'
       WHEN source_file LIKE '%\_late.csv' ESCAPE '\' THEN 'late' ELSE 'regular' END AS kind,
  count(*) AS rows, count(DISTINCT source_file) AS files,
  min(TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)) AS oldest_flight_date
FROM flights GROUP BY 1, 2
