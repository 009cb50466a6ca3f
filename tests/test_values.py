from tarmac.functions.values import parse_amount, parse_date, parse_whole_number, utc_date


def test_amount_parsing(spark):
    rows = [(" 1.5 ", 1.5), ("209,61", None), ("N/A", None), ("", None), ("-531.32", -531.32), ("+3", 3.0),
            (".5", 0.5), ("USD 233.37", None), ("1e5", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    assert got == [r[1] for r in rows]


def test_date_parsing(spark):
    import datetime as dt

    rows = [("2025-2-3", dt.date(2025, 2, 3)), (" 2025-02-03 ", dt.date(2025, 2, 3)), ("2025-02-30", None),
            ("03-02-2025", None), ("2025/02/03", None), ("n/a", None), ("", None), ("12025-01-01", None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "d string")
    assert [r[0] for r in df.select(parse_date("d")).collect()] == [r[1] for r in rows]


def test_whole_number(spark):
    df = spark.createDataFrame([(" 180 ",), ("unknown",), ("99999999999",), ("0",)], "s string")
    assert [r[0] for r in df.select(parse_whole_number("s")).collect()] == [180, None, None, 0]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_micros(1735696800000000) as t")  # 2025-01-01 02:00 UTC
        assert str(df.select(utc_date("t")).first()[0]) == "2025-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
