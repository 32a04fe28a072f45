-- Flights per non-NULL cancellation reason.
SELECT cancellation_reason, count(*) AS total
FROM flights WHERE cancellation_reason IS NOT NULL
GROUP BY cancellation_reason
ORDER BY total DESC, cancellation_reason
