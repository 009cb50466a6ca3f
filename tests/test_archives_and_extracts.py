"""One large CSV file read in many blocks, and histories kept from full extracts."""

import csv
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tarmac.sources import archive
from tarmac.sources.archive import csv_records, load_archive
from tarmac.sources.warehouse import Warehouse
from tarmac.streaming.history import apply_extract


def test_a_file_in_many_blocks_keeps_its_records(spark, tmp_path):
    rng = random.Random(5)
    odd = ["", "plain", " outer ", 'a "quoted" word', "two\nlines", "\n", '"', "x,y", "back\\slash", "é\r\nü", '\n\n",\n"', "long " * 40]
    rows = [(str(i), rng.choice(odd), rng.choice(odd)) for i in range(300)]
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in" / "history.csv", "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(["id", "note", "added"])
        for i, row in enumerate(rows):
            writer.writerow(row)
            if i % 50 == 0:
                out.write("\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        load = lambda: load_archive(spark, str(tmp_path / "in"), "history.csv", f"{tmp_path}/bronze", ["id", "note"], F.lit(datetime(2025, 1, 1)))
        assert spark.read.text(f"{tmp_path}/in/history.csv").rdd.getNumPartitions() > 10
        assert load() and not load()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/bronze").orderBy("_line_no").collect()
    assert [(r._line_no, r.id, r.note or "") for r in got] == [(i + 1, *row[:2]) for i, row in enumerate(rows)]
    assert {r._source_file for r in got} == {"history.csv"} and "added" in got[0]._rescued_data


def test_lines_of_one_block_are_numbered_in_short_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "RUN_BITS", 2)
    records = [f'{i},"a\nb ""{i}""\n\nc"' if i % 3 else f"{i},plain" for i in range(50)]
    (tmp_path / "history.csv").write_text("\n".join(records) + "\n")
    lines = archive._numbered_lines(spark, f"{tmp_path}/history.csv")
    assert lines.select("block").distinct().count() == 1 and lines.count() == 50 + 3 * sum(i % 3 > 0 for i in range(50))
    assert [r.line for r in csv_records(spark, f"{tmp_path}/history.csv").orderBy("record").collect()] == records


def test_history_of_full_extracts(spark, tmp_path):
    rng, wh = random.Random(2), Warehouse(spark, f"{tmp_path}/wh")
    wanted, current = [], {}
    for week in range(5):
        moment = datetime(2025, 1, 8) + timedelta(weeks=week)
        listed = {f"F{i}": rng.choice(["open", "Open", None]) for i in range(8) if rng.random() < 0.7}
        for key in set(current) | set(listed):
            if key in current and key in listed and current[key][1] == listed[key]:
                continue
            if key in current:
                wanted.append((*current.pop(key), moment))
            if key in listed:
                current[key] = (key, listed[key], moment)
        extract = spark.createDataFrame([*listed.items(), (None, "no key")], "flight_id string, status string")
        for _ in range(2 if week in (0, 3) else 1):
            apply_extract(wh, "history", extract, "flight_id", moment)
    wanted += [(*version, None) for version in current.values()]
    assert sorted(map(repr, (tuple(r) for r in wh.read("history").collect()))) == sorted(map(repr, wanted))
