-- Flights dimension after a first load (run 1 at 2025-04-01, seeing rows stamped
-- before it) and an incremental load (run 2 at 2025-07-01, seeing all rows).
WITH v AS (
    SELECT flight_id, flight_number, origin_airport_id, destination_airport_id,
           CASE WHEN regexp_full_match(trim(flight_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(split_part(trim(flight_date), '-', 1) || '-' || lpad(split_part(trim(flight_date), '-', 2), 2, '0')
                              || '-' || lpad(split_part(trim(flight_date), '-', 3), 2, '0') AS DATE) END AS flight_date,
           departure_time, aircraft_type, status, seats,
           _ingested_at AS ingested_at_silver, _source_file, _line_no
    FROM bronze_flights WHERE flight_id IS NOT NULL
), silver1 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at_silver DESC, _source_file DESC, _line_no DESC) rn
                   FROM v WHERE ingested_at_silver < TIMESTAMPTZ '2025-04-01 00:00:00+00') WHERE rn = 1
), run1 AS (
    SELECT *, row_number() OVER (ORDER BY flight_id) AS dimFlightKey,
           TIMESTAMPTZ '2025-04-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2025-04-01 00:00:00+00' AS updated_at
    FROM silver1
), mark AS (SELECT max(ingested_at_silver) AS m FROM run1),
silver2 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at_silver DESC, _source_file DESC, _line_no DESC) rn
                   FROM v WHERE ingested_at_silver < TIMESTAMPTZ '2025-07-01 00:00:00+00') WHERE rn = 1
), taken AS (SELECT s.* FROM silver2 s, mark WHERE s.ingested_at_silver > mark.m),
kept AS (SELECT r.* FROM run1 r WHERE r.flight_id NOT IN (SELECT flight_id FROM taken)),
updated AS (
    SELECT t.*, r.dimFlightKey, r.created_at, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at
    FROM taken t JOIN run1 r USING (flight_id)
), inserted AS (
    SELECT t.*, (SELECT max(dimFlightKey) FROM run1) + row_number() OVER (ORDER BY t.flight_id) AS dimFlightKey,
           TIMESTAMPTZ '2025-07-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at
    FROM taken t WHERE t.flight_id NOT IN (SELECT flight_id FROM run1)
)
SELECT flight_id, flight_number, origin_airport_id, destination_airport_id, flight_date, departure_time,
       aircraft_type, status, seats, ingested_at_silver, dimFlightKey, created_at, updated_at FROM kept
UNION ALL
SELECT flight_id, flight_number, origin_airport_id, destination_airport_id, flight_date, departure_time,
       aircraft_type, status, seats, ingested_at_silver, dimFlightKey, created_at, updated_at FROM updated
UNION ALL
SELECT flight_id, flight_number, origin_airport_id, destination_airport_id, flight_date, departure_time,
       aircraft_type, status, seats, ingested_at_silver, dimFlightKey, created_at, updated_at FROM inserted
