-- Monthly counted flights per airline and for the whole network ('ALL').
WITH c AS (
  SELECT airline, TRY_CAST(printf('%04d-%02d-01', year, month) AS DATE) AS ds
  FROM flights WHERE flight_number IS NOT NULL AND airline IS NOT NULL)
SELECT airline AS unique_id, ds, CAST(count(*) AS DOUBLE) AS y FROM c WHERE ds IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'ALL', ds, CAST(count(*) AS DOUBLE) FROM c WHERE ds IS NOT NULL GROUP BY 2
