import random

from tarmac.operators.latest import latest_per_key
from tarmac.operators.merge import merge_changes, merge_if_newer

SCHEMA = "k string, v string, ts int, f string, line int"


def test_latest_wins_and_ignores_order(spark):
    rows = [("F1", "a", 1, "x", 1), ("F1", "c", 3, "x", 2), ("F1", "b", 2, "y", 1), ("F2", "p", 5, "a", 1),
            ("F2", "q", 5, "a", 2), ("F2", "q", 5, "a", 2), (None, "n", 9, "z", 1), (" F1", "s", 1, "x", 9)]
    expected = {("F1", "c"), ("F2", "q"), (None, "n"), (" F1", "s")}
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, SCHEMA).repartition(3)
        got = {(r.k, r.v) for r in latest_per_key(df, ["k"], ["ts", "f", "line"]).collect()}
        assert got == expected


def test_batches_applied_one_after_another_equal_one_pass(spark):
    first = spark.createDataFrame([("F1", "a", 1, "x", 1), ("F1", "c", 3, "x", 1)], SCHEMA)
    second = spark.createDataFrame([("F1", "b", 2, "x", 1), ("F2", "z", 1, "x", 1)], SCHEMA)
    state = latest_per_key(first, ["k"], ["ts", "f", "line"])
    for batch in (second, second):  # the second batch is applied twice
        state = merge_if_newer(state, latest_per_key(batch, ["k"], ["ts", "f", "line"]), ["k"], ["ts", "f", "line"]).table
    assert {(r.k, r.v) for r in state.collect()} == {("F1", "c"), ("F2", "z")}


def test_merge_replaces_only_strictly_newer(spark):
    target = spark.createDataFrame([("B1", "old", 2, "f", 1)], SCHEMA)
    for ts, expect in ((1, "old"), (2, "old"), (3, "new")):
        source = spark.createDataFrame([("B1", "new", ts, "f", 1), ("B9", "ins", 1, "f", 1)], SCHEMA)
        result = merge_if_newer(target, source, ["k"], "ts")
        got = {r.k: r.v for r in result.table.collect()}
        assert got == {"B1": expect, "B9": "ins"}
        actions = {r.k: r._action for r in result.changes.collect()}
        assert actions.get("B9") == "insert"


def test_merge_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "t", 1, "f", 1)], SCHEMA)
    source = spark.createDataFrame([(None, "s", 5, "f", 1)], SCHEMA)
    got = sorted(r.v for r in merge_if_newer(target, source, ["k"], "ts").table.collect())
    assert got == ["s", "t"]


def test_merge_composite_key_needs_both_columns(spark):
    schema = "a string, b string, v string, ts int"
    target = spark.createDataFrame([("B1", "P1", "t", 1)], schema)
    source = spark.createDataFrame([("B1", "P2", "s", 5), ("B1", "P1", "u", 6)], schema)
    got = {(r.a, r.b): r.v for r in merge_if_newer(target, source, ["a", "b"], "ts").table.collect()}
    assert got == {("B1", "P1"): "u", ("B1", "P2"): "s"}


def test_merge_keeps_target_when_source_stamp_null(spark):
    target = spark.createDataFrame([("B1", "t", 1, "f", 1)], SCHEMA)
    source = spark.createDataFrame([("B1", "s", None, "f", 1)], SCHEMA)
    assert merge_if_newer(target, source, ["k"], "ts").table.select("v").first()[0] == "t"


def test_few_changes_meet_the_target_without_a_shuffle(spark):
    target = spark.createDataFrame([("B1", "t", 1, "f", 1), ("B2", "t", 5, "f", 1), (None, "t", 1, "f", 1)], SCHEMA)
    source = spark.createDataFrame([("B1", "s", 2, "f", 1), ("B2", "s", 5, "f", 1), ("B3", "s", 1, "f", 1), (None, "s", 2, "f", 1)], SCHEMA)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large target
    try:
        changes = merge_changes(target, source, ["k"], ["ts", "f"], few=True)
        assert "hashpartitioning" not in changes._jdf.queryExecution().executedPlan().toString()
        found = changes.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {(r.k, r._action) for r in found} == {("B1", "update"), ("B3", "insert"), (None, "insert")}
    assert sorted(map(repr, found)) == sorted(map(repr, merge_changes(target, source, ["k"], ["ts", "f"]).collect()))
