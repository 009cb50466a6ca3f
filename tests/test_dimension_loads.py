from pyspark.sql import functions as F

from tarmac.operators import dimensional
from tarmac.operators.dimensional import DimensionLookup, DimensionSpec, FactSpec, load_dimension, load_fact
from tarmac.session import run_folder
from tarmac.sources.warehouse import Warehouse

SPEC = DimensionSpec("dimItems", ("item_id",), "dimItemKey", tie_break=())
SCHEMA = "item_id string, name string, ingested_at_silver timestamp"


def rows(spark, data):
    return spark.createDataFrame(data, "item_id string, name string, ts string").select(
        "item_id", "name", F.col("ts").cast("timestamp").alias("ingested_at_silver")
    )


def test_new_members_keyed_above_maximum_and_existing_keep_keys(spark):
    wh = Warehouse(spark, run_folder(spark, "test-dim"))
    load_dimension(wh, SPEC, rows(spark, [("F2", "b", "2025-01-01"), ("F1", "a", "2025-01-01")]), ["2025-01-02"])
    report = load_dimension(
        wh, SPEC, rows(spark, [("F3", "c", "2025-01-05"), ("F1", "a2", "2025-01-05")]), ["2025-01-06"]
    )
    got = {r.item_id: (r.dimItemKey, r.name, str(r.created_at)[:10], str(r.updated_at)[:10]) for r in wh.read("dimItems").collect()}
    assert got == {
        "F1": (1, "a2", "2025-01-02", "2025-01-06"),
        "F2": (2, "b", "2025-01-02", "2025-01-02"),
        "F3": (3, "c", "2025-01-06", "2025-01-06"),
    }
    assert (report.inserted, report.updated) == (1, 1)


def test_rerun_changes_nothing_and_empty_target_is_first_load(spark):
    wh = Warehouse(spark, run_folder(spark, "test-dim-empty"))
    data = rows(spark, [("F1", "a", "2025-01-01")])
    wh.create_empty("dimItems", data.select("*", F.lit(None).cast("long").alias("dimItemKey"),
                                           F.lit(None).cast("timestamp").alias("created_at"),
                                           F.lit(None).cast("timestamp").alias("updated_at")), SPEC.keys)
    first = load_dimension(wh, SPEC, data, ["2025-01-02"])
    again = load_dimension(wh, SPEC, data, ["2025-01-03"])
    assert (first.inserted, again.inserted, again.updated) == (1, 0, 0)
    assert wh.read("dimItems").first().dimItemKey == 1


def test_catch_up_equals_sequential_runs(spark):
    data = rows(spark, [("B", "b1", "2025-01-01 05:00"), ("A", "a1", "2025-01-02 05:00"), ("B", "b2", "2025-01-03 05:00"),
                        ("C", "c1", "2025-01-03 06:00"), ("A", "a2", "2025-01-03 07:00")])
    runs = ["2025-01-02", "2025-01-03", "2025-01-04"]
    seq = Warehouse(spark, run_folder(spark, "test-seq"))
    for run in runs:
        load_dimension(seq, SPEC, data, [run])
    once = Warehouse(spark, run_folder(spark, "test-once"))
    load_dimension(once, SPEC, data, runs)
    key = ["item_id", "name", "dimItemKey", "created_at", "updated_at"]
    assert sorted(seq.read("dimItems").select(*key).collect()) == sorted(once.read("dimItems").select(*key).collect())


def test_fact_keys_from_members_present_at_its_run(spark):
    wh = Warehouse(spark, run_folder(spark, "test-fact"))
    load_dimension(wh, SPEC, rows(spark, [("F1", "a", "2025-01-01")]), ["2025-01-02"])
    spec = FactSpec("factSales", ("sale_id",), ("sale_id", "item_id", "ingested_at_silver"),
                    (DimensionLookup("dimItems", "dimItemKey", (("item_id", "item_id"),)),), tie_break=())
    sales = spark.createDataFrame([("S1", "F1", "2025-01-01"), ("S2", "F9", "2025-01-01"), ("S1", "F1", "2025-01-01 01:00")],
                                  "sale_id string, item_id string, ts string").select(
        "sale_id", "item_id", F.col("ts").cast("timestamp").alias("ingested_at_silver"))
    load_fact(wh, spec, sales, ["2025-01-02"])
    got = {r.sale_id: r.dimItemKey for r in wh.read("factSales").collect()}
    assert got == {"S1": 1, "S2": None}


def test_only_facts_that_change_are_looked_up(spark, monkeypatch):
    wh = Warehouse(spark, run_folder(spark, "test-fact-lookups"))
    load_dimension(wh, SPEC, rows(spark, [("F1", "a", "2025-01-01")]), ["2025-01-02"])
    spec = FactSpec("factItems", ("name",), ("name", "item_id", "ingested_at_silver"),
                    (DimensionLookup("dimItems", "dimItemKey", (("item_id", "item_id"),)),), tie_break=())
    load_fact(wh, spec, rows(spark, [("F1", "S1", "2025-01-01"), ("F1", "S2", "2025-01-01")]), ["2025-01-02"])
    looked_up, lookup = [], dimensional.lookup_dimensions

    def recorded(facts, *rest):
        looked_up.extend(r.name for r in facts.collect())
        return lookup(facts, *rest)

    monkeypatch.setattr(dimensional, "lookup_dimensions", recorded)
    again = rows(spark, [("F1", "S1", "2025-01-01"), ("F9", "S2", "2025-01-03"), ("F1", "S3", "2025-01-03")])
    report = load_fact(wh, spec, again, ["2025-01-04"], since="2024-12-31")
    assert sorted(looked_up) == ["S2", "S3"] and (report.inserted, report.updated) == (1, 1)
    assert {r.name: r.dimItemKey for r in wh.read("factItems").collect()} == {"S1": 1, "S2": None, "S3": 1}
