-- Violations per bookings rule over all bronze rows, plus the rows kept.
SELECT 'rule1' AS rule, count(*) FILTER (WHERE booking_id IS NULL) AS row_count FROM bronze_bookings
UNION ALL
SELECT 'rule2', count(*) FILTER (WHERE passenger_id IS NULL) FROM bronze_bookings
UNION ALL
SELECT 'kept', count(*) FILTER (WHERE booking_id IS NOT NULL AND passenger_id IS NOT NULL) FROM bronze_bookings
