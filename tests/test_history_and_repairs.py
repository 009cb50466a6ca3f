"""Histories, as-of values and repairs of the fact against plain loops over small made-up feeds."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tarmac.operators.dimensional import FactSpec, correct_fact
from tarmac.operators.rescued import promote_fields
from tarmac.plans import gold, reports
from tarmac.plans.gold import FACT, GoldJob, late_member_repairs, repair_fact_keys
from tarmac.sources.bronze import read_bronze
from tarmac.sources.warehouse import Warehouse
from tarmac.streaming.history import HistoryFlow

DAY_ONE = datetime(2025, 3, 1, 2)
LOAD = "_rescued_data string, _source_file string, _line_no int, _ingested_at timestamp"
COLUMNS = {
    "bookings": ["booking_id", "passenger_id", "flight_id", "airport_id", "amount", "booking_date"],
    "flights": ["flight_id", "flight_date"], "passengers": ["passenger_id", "full_name", "loyalty_tier"], "airports": ["airport_id", "city"],
}


def made_up(rng):
    pick = lambda letter, n: rng.choice([None, *(f"{letter}{i}" for i in range(n))])
    values = {
        "bookings": lambda: (pick("B", 40), pick("P", 8), pick("F", 8), pick("A", 3), rng.choice(["1", "2,5", "1,2.5", "x", None, " 3 "]), "2025-03-01"),
        "flights": lambda: (pick("F", 9), "2025-04-01"), "passengers": lambda: (pick("P", 9), rng.choice(["Ada", "ada"]), rng.choice(["none", "gold", None])),
        "airports": lambda: (pick("A", 4), "Rome"),
    }
    feeds = {}
    for feed, row in values.items():
        rows = []
        for day in range(6):
            for file in range(2):
                moment = DAY_ONE + timedelta(days=day, seconds=rng.choice([0, file]))
                rows += [(*row(), None, f"{day}-{file}.csv", line, moment) for line in range(1, 12 if feed == "bookings" else 3)]
        feeds[feed] = rows + rng.sample(rows, 5)
    return feeds


@pytest.fixture(scope="module")
def feeds():
    return made_up(random.Random(8))


@pytest.fixture(scope="module")
def tables(spark, feeds, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    for feed, rows in feeds.items():
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS[feed]) + ", " + LOAD).write.parquet(f"{folder}/bronze_{feed}.parquet")
    return folder


def periods(rows):
    """Versions of each passenger, from (id, name, tier, ..., file, line, moment) rows."""
    last = {}
    for r in sorted((r for r in rows if r[0]), key=lambda r: (r[-1], r[-3], r[-2])):
        last[r[0], r[-1]] = r[:3]
    found = []
    for (key, moment), values in sorted(last.items()):
        if found and found[-1][0] == key:
            if found[-1][:3] == values:
                continue
            found[-1] = (*found[-1][:4], moment)
        found.append((*values, moment, None))
    return found


def test_history_is_the_same_for_any_batches(spark, feeds, tables, tmp_path):
    bronze, wanted = read_bronze(spark, tables, "passengers"), periods(feeds["passengers"])
    days = [bronze.where(F.dayofmonth("_ingested_at") == d) for d in range(1, 7)]
    for name, order in {"whole": None, "shuffled": [3, 0, 5, 3, 1, 4, 2, 0]}.items():
        flow = HistoryFlow(Warehouse(spark, f"{tmp_path}/{name}"), "passengers")
        for batch in [bronze] if order is None else [days[i] for i in order]:
            flow.apply(batch)
        got = [tuple(r) for r in flow.wh.read(flow.table).orderBy("passenger_id", "valid_from").collect()]
        assert got == wanted and len(got) > 12


def test_tier_when_booked(spark, feeds, tables):
    history = periods(feeds["passengers"])
    current, first = {}, {}
    for r in sorted((r for r in feeds["bookings"] if r[0]), key=lambda r: (r[-1], r[-3], r[-2])):
        first.setdefault(r[0], r[-1])
        if r[1]:
            current[r[0]] = r[1]
    held = lambda p, t: next((v[2] for v in history if v[0] == p and v[3] <= t and (v[4] is None or t < v[4])), None)
    wanted = {b: (p, first[b], held(p, first[b]), held(p, datetime.max)) for b, p in current.items()}
    result = reports.booking_tier_when_booked(spark, tables)
    assert {r.booking_id: (r.passenger_id, r.booked_at, r.tier_when_booked, r.tier_now) for r in result.collect()} == wanted
    assert result.count() == len(wanted)
    assert "NestedLoop" not in result._jdf.queryExecution().executedPlan().toString()


def test_repairs_caught_up_equal_daily_repairs(spark, tables):
    runs = gold.daily_runs(DAY_ONE.date(), DAY_ONE.date() + timedelta(days=5))
    daily, wanted = GoldJob(spark, tables, "daily"), Counter()
    for run in runs:
        daily.load_all([run])
        before = {r.booking_id: r for r in daily.read(FACT.table).collect()}
        for row in repair_fact_keys(daily).collect():
            for lookup in FACT.lookups:
                if before[row.booking_id][lookup.surrogate_key] is None and row[lookup.surrogate_key] is not None:
                    day = (datetime.fromisoformat(run) - timedelta(days=1)).date()
                    wanted[day, lookup.table, row[lookup.join_keys[0][0]], row[lookup.surrogate_key]] += 1
    once = GoldJob(spark, tables, "once")
    once.load_all(runs)
    got = {tuple(r)[:4]: r.repaired_rows for r in late_member_repairs(once, runs).collect()}
    assert got == dict(wanted) and len(got) > 3
    repair_fact_keys(once)
    rows = [sorted(map(repr, job.read(FACT.table).collect())) for job in (daily, once)]
    assert rows[0] == rows[1]


def test_a_changed_rule_corrects_amounts_only(spark, tables, monkeypatch):
    plain = {r.booking_id: r for r in gold.gold_fact_bookings_load(spark, tables).collect()}
    jobs = []
    monkeypatch.setattr(gold, "_two_full_runs", lambda *a, run=gold._two_full_runs: jobs.append(run(*a)) or jobs[-1])
    got = {r.booking_id: r for r in gold.fact_reprocess_after_rule_change(spark, tables).collect()}
    assert got.keys() == plain.keys()
    differing = {b for b in got if got[b] != plain[b]}
    assert differing and all(plain[b].amount is None and got[b].amount == 2.5 for b in differing)
    assert all({**got[b].asDict(), "amount": 0} == {**plain[b].asDict(), "amount": 0} for b in got)
    job = jobs[0]
    assert correct_fact(job.wh, FACT, job.read("silver_bookings_retyped"), ["amount"]) == 0
    again = job.load_fact(["2025-07-02 00:00:00"])
    assert (again.inserted, again.updated) == (0, 0)


def test_a_correction_compares_facts_by_the_corrected_columns_only(spark, tmp_path, monkeypatch):
    wh, spec = Warehouse(spark, str(tmp_path)), FactSpec("f", ("k",), ("k", "v", "note", "day"), lookups=(), stamp="day", tie_break=())
    facts = spark.range(20).selectExpr("string(id) k", "id v", "'a long remark' note", "date'2025-03-01' day")
    wh.create("f", facts, ["k"])
    saved, checkpoint = [], type(facts).checkpoint
    monkeypatch.setattr(type(facts), "checkpoint", lambda df, eager=True: saved.append(df) or checkpoint(df, eager))
    source = facts.selectExpr("k", "day", "CASE WHEN k = '7' THEN NULL WHEN k = '8' THEN 80 ELSE v END v")
    assert correct_fact(wh, spec, source, ["v"]) == 2
    assert "note" not in saved[0].columns
    assert {r.k: r.v for r in wh.read("f").collect()} == {str(i): {7: None, 8: 80}.get(i, i) for i in range(20)}
    assert wh.read("f").where("note = 'a long remark'").count() == 20


def test_promoted_fields_leave_the_rescued_text(spark):
    texts = [
        '{"promo":"  a ","_file_path":"f"}', '{"x":"1","promo":null,"é\\"":"2","x":"3","_file_path":"f"}', '{"Promo":"b","_file_path":"f"}',
        "[1]", "not json", None, '{ "x" : "kept as it is" }', '{"agent":"z"}',
    ]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "id int, _rescued_data string, after int")
    wide = promote_fields(df, ["promo", "agent"])
    assert wide.columns == ["id", "promo", "agent", "_rescued_data", "after"]
    rows = {r.id: r for r in wide.collect()}
    assert [rows[i].promo for i in range(8)] == ["  a ", None, None, None, None, None, None, None] and rows[7].agent == "z"
    assert rows[0]._rescued_data is None and rows[7]._rescued_data is None
    assert rows[1]._rescued_data == '{"x":"1","é\\"":"2","x":"3","_file_path":"f"}'
    assert [rows[i]._rescued_data for i in range(2, 7)] == texts[2:7]
    assert json.loads(rows[2]._rescued_data)["Promo"] == "b"


def test_change_feed_tells_what_daily_loads_changed(spark, tables, tmp_path):
    runs = gold.daily_runs(DAY_ONE.date(), DAY_ONE.date() + timedelta(days=5))
    daily, wanted, stored = GoldJob(spark, tables, "daily-changes"), {}, {}
    for run in runs:
        daily.load_all([run])
        after = {r.booking_id: r.asDict() for r in daily.read(FACT.table).drop(gold.STAMP).collect()}
        for key, row in after.items():
            differing = [c for c in row if key in stored and stored[key][c] != row[c]]
            if key not in stored or differing:
                day = (datetime.fromisoformat(run) - timedelta(days=1)).date()
                wanted[day, key] = {**row, "change": "update" if differing else "insert", "changed_columns": differing}
        stored = after
    assert {"insert", "update"} == {w["change"] for w in wanted.values()}
    once = gold.publish_fact_changes(GoldJob(spark, tables, "changes-once"), runs)
    resumed = str(tmp_path / "resumed")
    for part in (runs[:2], runs[2:3], runs[2:3], runs[3:], runs):
        last = gold.publish_fact_changes(GoldJob(spark, tables, "", resumed), part)
    for feed in (once, last):
        rows = [r.asDict() for r in feed.collect()]
        assert {(r.pop("run_date"), r["booking_id"]): r for r in rows} == wanted and len(rows) == len(wanted)


def test_placeholders_caught_up_equal_daily_loads(spark, tables):
    runs = gold.daily_runs(DAY_ONE.date(), DAY_ONE.date() + timedelta(days=5))
    daily, once = GoldJob(spark, tables, "inferred-daily"), GoldJob(spark, tables, "inferred-once")
    known = {}
    for run in runs:
        gold.load_with_inferred_members(daily, [run])
        members = {(r.dimension, r.natural_key): r for r in gold.inferred_members(daily).collect()}
        assert all((members[k].surrogate_key, members[k].created_at) == (r.surrogate_key, r.created_at) for k, r in known.items())
        filled = [k for k, r in known.items() if r.placeholder and not members[k].placeholder]
        known = members
        for lookup in FACT.lookups:
            assert daily.read(FACT.table).where(F.col(lookup.surrogate_key).isNull() & F.col(lookup.join_keys[0][0]).isNotNull()).isEmpty()
    assert filled or any(r.placeholder for r in known.values())
    gold.load_with_inferred_members(once, runs)
    assert {(r.dimension, r.natural_key): r for r in gold.inferred_members(once).collect()} == known
    for lookup in FACT.lookups:
        keys = sorted(r.surrogate_key for r in known.values() if r.dimension == lookup.table)
        assert keys == list(range(1, len(keys) + 1))
        # Attributes and times of members agree too, whether filled at once or later.
        assert sorted(map(repr, daily.read(lookup.table).collect())) == sorted(map(repr, once.read(lookup.table).collect()))


def test_month_closes_follow_every_booking(spark, tmp_path):
    rng = random.Random(3)
    dates = ["2025-01-05", "2025-01-31", "2025-02-01", "bad", None]
    rows = [
        (rng.choice([None, *(f"B{i}" for i in range(30))]), rng.choice(["P", "P", "P", None]), rng.choice(["1", "2", None]), rng.choice(dates),
         None, "f.csv", line, datetime(2025, 1, 1) + timedelta(days=rng.randrange(200)))
        for line in range(150)
    ]
    rows.append(("EDGE", "P", "5", "2025-01-05", None, "f.csv", 150, datetime(2025, 2, 1)))
    spark.createDataFrame(rows, "booking_id string, passenger_id string, amount string, booking_date string, " + LOAD).write.parquet(f"{tmp_path}/bronze_bookings.parquet")
    wanted, before = {}, {}
    for month in range(2, 8):
        close, now = datetime(2025, month, 1), {}
        for r in sorted((r for r in rows if r[0] and r[1] and r[7] < close), key=lambda r: (r[7], r[6])):
            now[r[0]] = (r[3] and r[3] != "bad" and datetime.fromisoformat(r[3]).date().replace(day=1) or None, r[2] and float(r[2]))
        for m in {v[0] for v in [*now.values(), *before.values()]}:
            here = {b: v[1] for b, v in now.items() if v[0] == m}
            then = {b: v[1] for b, v in before.items() if v[0] == m}
            amounts = [a for a in here.values() if a is not None]
            wanted[close, m] = (
                len(here), sum(amounts) if amounts else None, sum(b not in before for b in here), sum(b in then and then[b] != here[b] for b in here),
                sum(b in before and b not in then for b in here), sum(b not in here for b in then),
            )
        before = now
    got = reports.revenue_by_month_close(spark, str(tmp_path)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == wanted and len(got) == len(wanted)
