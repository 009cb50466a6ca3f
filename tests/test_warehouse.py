import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.matching import mark_matches
from tarmac.sources.warehouse import PART, Warehouse, part_of


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), rows_per_part=100)


def numbers(spark, *ranges):
    df = spark.range(*ranges[0])
    for r in ranges[1:]:
        df = df.union(spark.range(*r))
    return df.select(F.col("id").cast("string").alias("k"), F.lit("old").alias("v"))


def files(wh, table):
    """Data files of each part."""
    rows = wh.spark.table(wh.name(table)).select(PART, F.input_file_name().alias("f")).distinct().collect()
    return {p: {r.f for r in rows if r[PART] == p} for p in {r[PART] for r in rows}}


def test_a_changed_key_leaves_the_files_of_other_parts_alone(spark, wh):
    wh.create("t", numbers(spark, (0, 1000)), ["k"])
    assert wh.parts("t") == 10 and wh.read("t").columns == ["k", "v"]
    before = files(wh, "t")
    wh.upsert("t", spark.createDataFrame([("7", "new")], "k string, v string"), ["k"])
    after = files(wh, "t")
    touched = spark.range(1).select(F.lit("7").alias("k")).select(part_of(["k"], 10)).first()[0]
    assert {p for p in before if before[p] != after[p]} == {touched}
    assert wh.read("t").count() == 1000
    assert [r.k for r in wh.read("t").where("v = 'new'").collect()] == ["7"]


def test_a_failed_write_leaves_the_table_readable(spark, wh):
    wh.create("t", numbers(spark, (0, 1000)), ["k"])
    broken = spark.createDataFrame([("7", "new")], "k string, v string").withColumn("v", F.when(F.rand() >= 0, F.raise_error(F.lit("lost"))).otherwise("x"))
    with pytest.raises(Exception, match="lost"):
        wh.upsert("t", broken, ["k"])
    assert wh.read("t").where("v = 'old'").count() == 1000


def test_a_growing_table_is_split_anew(spark, wh):
    wh.create("t", numbers(spark, (0, 10)), ["k"])
    assert wh.parts("t") == 1
    wh.upsert("t", numbers(spark, (5, 900)), ["k"])
    assert wh.parts("t") == 9 and wh.read("t").count() == wh.read("t").distinct().count() == 900
    wh.upsert("t", numbers(spark, (890, 910)), ["k"])
    assert wh.read("t").count() == 910


def test_removed_keys_and_emptied_parts(spark, wh):
    wh.create("t", numbers(spark, (0, 1000)), ["k"])
    part = F.expr(f"pmod(xxhash64(k), {wh.parts('t')})")
    gone = numbers(spark, (0, 1000)).where((part == 3) | F.col("k").isin("1", "2"))
    left = 1000 - gone.count()
    wh.remove("t", gone.select("k"), ["k"])
    wh.remove("t", gone.select("k"), ["k"])
    assert wh.read("t").count() == left and 3 not in files(wh, "t")
    wh.upsert("t", gone, ["k"])
    assert wh.read("t").count() == 1000


def test_old_versions_are_removed_and_current_ones_kept(spark, wh, tmp_path):
    wh.create("t", numbers(spark, (0, 1000)), ["k"])
    wh.replace("whole", numbers(spark, (0, 5)))
    wh.replace("whole", numbers(spark, (0, 6)))
    wh.upsert("t", spark.createDataFrame([("7", "secret")], "k string, v string"), ["k"])
    wh.upsert("t", spark.createDataFrame([("7", "new")], "k string, v string"), ["k"])
    assert wh.remove_old_versions() >= 3 and wh.remove_old_versions() == 0
    assert wh.read("t").count() == 1000 and wh.read("whole").count() == 6
    stored = [os.path.join(d, f) for d, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")]
    assert "secret" not in {r.v for r in spark.read.parquet(*stored).select("v").distinct().collect()}


def test_tables_without_keys_refuse_upserts(spark, wh):
    wh.create("t", numbers(spark, (0, 5)))
    with pytest.raises(ValueError, match="without keys"):
        wh.upsert("t", numbers(spark, (0, 5)), ["k"])


def test_many_changes_replace_all_rows_of_their_keys(spark, wh, monkeypatch):
    monkeypatch.setattr("tarmac.sources.warehouse.FEW_ROWS", 50)
    old = numbers(spark, (0, 1000), (0, 10)).unionByName(spark.createDataFrame([(None, "old")], "k string, v string"))
    wh.create("t", old, ["k"], rows=1011)
    assert wh.parts("t") == 11
    new = numbers(spark, (5, 105), (5, 6), (2000, 2001)).withColumn("v", F.lit("new")).unionByName(spark.createDataFrame([(None, "new")], "k string, v string"))
    wh.upsert("t", new.checkpoint(), ["k"])
    counts = {(r.k, r.v): r["count"] for r in wh.read("t").groupBy("k", "v").count().collect()}
    expected = {(str(i), "old"): 2 if i < 10 else 1 for i in range(1000) if not 5 <= i < 105} | {(str(i), "new"): 1 for i in [*range(6, 105), 2000]}
    assert counts == expected | {("5", "new"): 2, (None, "old"): 1, (None, "new"): 1}


def test_changes_do_not_shuffle_the_table(spark, wh, monkeypatch):
    plans = []
    put = Warehouse._put
    monkeypatch.setattr(Warehouse, "_put", lambda self, table, rows, *more: (plans.append(rows._jdf.queryExecution().sparkPlan().toString()), put(self, table, rows, *more)))
    wh.create("t", numbers(spark, (0, 1000)), ["k"])
    wh.upsert("t", numbers(spark, (5, 10)).checkpoint(), ["k"])
    monkeypatch.setattr("tarmac.sources.warehouse.FEW_ROWS", 1)
    wh.upsert("t", numbers(spark, (5, 10)).checkpoint(), ["k"])
    assert "BroadcastHashJoin" in plans[0] and not any("SortMergeJoin" in plan for plan in plans)


def test_rows_that_many_changes_leave_alone_are_not_shuffled(spark, wh, monkeypatch):
    plans = []
    monkeypatch.setattr(Warehouse, "_put", lambda self, table, rows, *more: plans.append(rows._jdf.queryExecution().sparkPlan()))
    monkeypatch.setattr("tarmac.sources.warehouse.FEW_ROWS", 1)
    wh.create("t", numbers(spark, (0, 1000)), ["k"])
    wh.upsert("t", numbers(spark, (5, 10)).checkpoint(), ["k"])
    assert plans[0].nodeName() == "Union"
    untouched, changed = (plans[0].children().apply(i).toString() for i in range(2))
    assert "Exchange" not in untouched and "Exchange" in changed


def test_rows_with_a_wanted_key_are_marked(spark):
    table = numbers(spark, (0, 50_000)).unionByName(spark.createDataFrame([(None, "old")], "k string, v string"))
    marked = mark_matches(table, numbers(spark, (0, 1000), (0, 10)), ["k"], 1010, "m")
    found = {r.k for r in marked.where("m").collect()}
    assert marked.count() == 50_001 and {str(i) for i in range(1000)} <= found and len(found) < 1005


def test_small_tables_in_parts_are_sent_to_the_large_side_of_a_join(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.create("members", spark.range(10).withColumn("name", F.lit("a")), ["id"])
    size = lambda: int(spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('members')}").where("col_name = 'Statistics'").first()["data_type"].split()[0])
    before = size()
    wh.upsert("members", spark.range(10, 5000).withColumn("name", F.lit("b")).checkpoint(), ["id"])
    assert size() > before
    plan = spark.range(100_000_000).join(wh.read("members"), "id")._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan
