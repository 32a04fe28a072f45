-- Mean positive departure delay of operated flights per month, exact decimal rounding.
SELECT month,
  CAST(round(sum(CAST(departure_delay AS DECIMAL(38, 10))) / count(*), 2) AS DOUBLE) AS avg_departure_delay
FROM flights
WHERE cancelled = 0 AND (departure_delay > 0 AND NOT isnan(departure_delay))
GROUP BY month
ORDER BY month
