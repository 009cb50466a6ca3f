-- Per feed and file: lines appended more than once and the surplus rows.
WITH lines AS (
    SELECT 'bookings' AS feed, _source_file, _line_no, count(*) AS copies FROM bronze_bookings GROUP BY ALL
    UNION ALL
    SELECT 'flights', _source_file, _line_no, count(*) FROM bronze_flights GROUP BY ALL
    UNION ALL
    SELECT 'passengers', _source_file, _line_no, count(*) FROM bronze_passengers GROUP BY ALL
    UNION ALL
    SELECT 'airports', _source_file, _line_no, count(*) FROM bronze_airports GROUP BY ALL
)
SELECT feed, _source_file, count(*) AS replayed_lines, sum(copies - 1)::BIGINT AS extra_rows
FROM lines WHERE copies > 1
GROUP BY feed, _source_file
