-- Bookings and revenue per airport and booking date over the current bookings.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id
                                     ORDER BY _ingested_at DESC, _source_file DESC, _line_no DESC) AS rn
        FROM bronze_bookings
        WHERE booking_id IS NOT NULL AND passenger_id IS NOT NULL
    ) WHERE rn = 1
), typed AS (
    SELECT airport_id,
           CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN CAST(trim(amount) AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(trim(booking_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(split_part(trim(booking_date), '-', 1) || '-' || lpad(split_part(trim(booking_date), '-', 2), 2, '0')
                              || '-' || lpad(split_part(trim(booking_date), '-', 3), 2, '0') AS DATE) END AS booking_date
    FROM cur
)
SELECT airport_id, booking_date, count(*) AS bookings, sum(amount) AS revenue
FROM typed
GROUP BY airport_id, booking_date
