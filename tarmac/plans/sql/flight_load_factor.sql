-- Current bookings per known flight against the flight's current seat count.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id
                                     ORDER BY _ingested_at DESC, _source_file DESC, _line_no DESC) AS rn
        FROM bronze_bookings
        WHERE booking_id IS NOT NULL AND passenger_id IS NOT NULL
    ) WHERE rn = 1
), flights AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY flight_id
                                     ORDER BY _ingested_at DESC, _source_file DESC, _line_no DESC) AS rn
        FROM bronze_flights WHERE flight_id IS NOT NULL
    ) WHERE rn = 1
), per_flight AS (
    SELECT flight_id, count(*) AS bookings FROM cur GROUP BY flight_id
)
SELECT p.flight_id, p.bookings,
       CASE WHEN regexp_full_match(trim(f.seats), '[0-9]+') THEN TRY_CAST(trim(f.seats) AS INTEGER) END AS seats,
       CASE WHEN regexp_full_match(trim(f.seats), '[0-9]+') AND TRY_CAST(trim(f.seats) AS INTEGER) > 0
            THEN p.bookings / TRY_CAST(trim(f.seats) AS INTEGER) END AS load_factor
FROM per_flight p JOIN flights f ON p.flight_id = f.flight_id
