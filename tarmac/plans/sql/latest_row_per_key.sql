-- Current row per non-NULL passenger_id by arrival stamp, then file, then line.
SELECT passenger_id, full_name, email, phone, nationality, birth_date, loyalty_tier,
       _source_file, _line_no, _ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY passenger_id
                                 ORDER BY _ingested_at DESC, _source_file DESC, _line_no DESC) AS rn
    FROM bronze_passengers WHERE passenger_id IS NOT NULL
) WHERE rn = 1
