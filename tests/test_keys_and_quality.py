import pytest

from tarmac.operators.keys import assign_surrogate_keys
from tarmac.operators.quality import ExpectationFailed, expect_or_drop, expect_or_fail, rule_counts


def test_keys_dense_and_independent_of_partitioning(spark):
    names = [f"K{i:04d}" for i in range(250)] + ["k0001", " K0001", "Ä"]
    expected = {n: i + 11 for i, n in enumerate(sorted(names))}
    for parts in (1, 7):
        df = spark.createDataFrame([(n,) for n in reversed(names)], "k string").repartition(parts)
        keyed = assign_surrogate_keys(df, ["k"], "sk", start_after=10, rows_per_range=40)
        assert {r.k: r.sk for r in keyed.collect()} == expected


def test_keys_of_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert assign_surrogate_keys(df, ["k"], "sk").count() == 0


def test_expect_or_drop_counts_each_rule(spark):
    df = spark.createDataFrame([("B1", "P1"), (None, "P1"), ("B3", None), (None, None), ("", "")], "b string, p string")
    rules = {"rule1": "b IS NOT NULL", "rule2": "p IS NOT NULL"}
    assert {r.rule: r.row_count for r in rule_counts(df, rules).collect()} == {"rule1": 2, "rule2": 2, "kept": 2}
    assert sorted(r.b for r in expect_or_drop(df, rules).collect()) == ["", "B1"]


def test_expect_or_fail_names_rule(spark):
    df = spark.createDataFrame([("F1",), (None,)], "flight_id string")
    with pytest.raises(ExpectationFailed, match="valid_flight_id"):
        expect_or_fail(df, "valid_flight_id", "flight_id IS NOT NULL")
