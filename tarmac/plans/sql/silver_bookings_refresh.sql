-- Append-only silver bookings: every bronze row with both ids, typed, stamped.
SELECT booking_id, passenger_id, flight_id, airport_id,
       CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN CAST(trim(amount) AS DOUBLE) END AS amount,
       CASE WHEN regexp_full_match(trim(booking_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(split_part(trim(booking_date), '-', 1) || '-' || lpad(split_part(trim(booking_date), '-', 2), 2, '0')
                          || '-' || lpad(split_part(trim(booking_date), '-', 3), 2, '0') AS DATE) END AS booking_date,
       currency, fare_class, channel, seat_no, remarks, _ingested_at AS ingested_at_silver
FROM bronze_bookings
WHERE booking_id IS NOT NULL AND passenger_id IS NOT NULL
