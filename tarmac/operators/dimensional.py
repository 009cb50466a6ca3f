"""Incremental loads of a star schema: dimensions with surrogate keys, and a fact.

Dimension load, per scheduled run:
  mark (greatest stamp in the target, or a caller's ``since``) -> rows changed
  after it -> look up existing members -> split new / existing -> number new
  members above the greatest key in natural-key order -> audit times -> union
  -> upsert into the parts of the table that hold them, or create it on the first load.

Both loads accept several scheduled runs at once (``runs``: ascending run
times; a run sees rows stamped before its time). Catching up a backlog this
way is one set-based pass whose result equals running the loads one after
another: a member is keyed by the first run that sees it, ``created_at`` is
that run's time, ``updated_at`` the time of the last run that took a newer
row, and a fact row looks up the members that existed at its own run
(surrogate keys never change, so "existed" is ``created_at <= run time``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.values import micros_of, timestamp_at
from tarmac.operators.incremental import changed_since, effective_mark, max_surrogate_key
from tarmac.operators.keys import assign_surrogate_keys
from tarmac.operators.matching import possible_matches
from tarmac.operators.merge import merge_changes
from tarmac.sources.warehouse import FEW_ROWS, Warehouse

AUDIT_COLUMNS = ["created_at", "updated_at"]


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed and stamped."""

    table: str
    keys: tuple[str, ...]
    surrogate_key: str
    stamp: str = "ingested_at_silver"
    # Lineage columns that order versions sharing a stamp; not stored in gold.
    tie_break: tuple[str, ...] = ("_ingested_at", "_source_file", "_line_no")
    # Rows are stamped with the time of the run that brought them, which loads them too.
    stamped_by_runs: bool = False


@dataclass(frozen=True)
class DimensionLookup:
    """A dimension the fact references: join pairs (fact column, dimension column)."""

    table: str
    surrogate_key: str
    join_keys: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class FactSpec:
    table: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    lookups: tuple[DimensionLookup, ...]
    stamp: str = "ingested_at_silver"
    tie_break: tuple[str, ...] = ("_ingested_at", "_source_file", "_line_no")
    stamped_by_runs: bool = False


@dataclass
class LoadReport:
    table: str
    inserted: int = 0
    updated: int = 0
    created: bool = False
    extra: dict = field(default_factory=dict)


def run_index(stamp: str, cutoffs: Sequence[int], inclusive: bool = False) -> Column:
    """1-based index of the first run that sees the stamp."""
    if len(cutoffs) == 1:
        return F.lit(1)
    bounds = F.array(*[timestamp_at(c) for c in cutoffs[:-1]])
    return F.size(F.filter(bounds, lambda b: b < F.col(stamp) if inclusive else b <= F.col(stamp))) + F.lit(1)


def _run_time(index: Column, cutoffs: Sequence[int]) -> Column:
    if len(cutoffs) == 1:
        return timestamp_at(cutoffs[0])
    return F.element_at(F.array(*[timestamp_at(c) for c in cutoffs]), index)


def _visible_changes(changes: DataFrame, stamp: str, mark: int | None, cutoffs: Sequence[int], inclusive: bool) -> DataFrame:
    rows, last = changed_since(changes, stamp, mark), timestamp_at(cutoffs[-1])
    seen = F.col(stamp) <= last if inclusive else F.col(stamp) < last
    return rows.filter(seen).withColumn("_run", run_index(stamp, cutoffs, inclusive))


def _order_struct(df: DataFrame, stamp: str, tie_break: Sequence[str]) -> Column:
    return F.struct(F.col(stamp), *[F.col(c) for c in tie_break if c in df.columns])


def _latest_with_runs(rows: DataFrame, keys: Sequence[str], attrs: Sequence[str], stamp: str, tie_break: Sequence[str]) -> DataFrame:
    """Per key: its latest row's attributes, the first and last run that took it."""
    latest = F.max_by(F.struct(*[F.col(c) for c in attrs]), _order_struct(rows, stamp, tie_break))
    return rows.groupBy(*keys).agg(
        latest.alias("_row"), F.min("_run").alias("_first_run"), F.max("_run").alias("_last_run")
    ).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in attrs], "_first_run", "_last_run")


def load_dimension(
    wh: Warehouse,
    spec: DimensionSpec,
    changes: DataFrame,
    runs: Sequence[str],
    since: str | None = None,
    named: DataFrame | None = None,
) -> LoadReport:
    """Load changed members into the dimension table, keyed and stamped.

    ``changes`` holds silver rows (one or several versions per key) with the
    stamp column. An existing member is replaced only by a strictly newer row,
    keeping its surrogate key and ``created_at``. Keys that facts name
    (``named``, from ``named_members``) and that no row brings by then become
    placeholder members: without attributes or stamp, until their row arrives.
    """
    cutoffs = sorted(micros_of(r) for r in runs)
    keys = list(spec.keys)
    attrs = [c for c in changes.columns if c not in keys and c not in spec.tie_break]
    target = wh.read(spec.table)
    mark = effective_mark(target, spec.stamp, since)
    rows = _visible_changes(changes, spec.stamp, mark, cutoffs, spec.stamped_by_runs)
    members = _latest_with_runs(rows, keys, attrs, spec.stamp, spec.tie_break)
    if named is None:
        members = members.withColumn("_inferred", F.lit(False))
    else:
        inferred = F.col("_first_run").isNull() | F.coalesce(F.col("_named_run") < F.col("_first_run"), F.lit(False))
        members = members.join(named, keys, "full").withColumn("_inferred", inferred).withColumns(
            {"_first_run": F.least("_first_run", "_named_run"), "_last_run": F.coalesce("_last_run", "_named_run")}
        ).drop("_named_run")

    sk = spec.surrogate_key
    out_cols = keys + attrs + [sk] + AUDIT_COLUMNS
    if target is not None:
        existing_keys = target.select(*keys, sk, "created_at", F.col(spec.stamp).alias("_t_stamp"))
        looked_up = members.join(existing_keys, keys, "left")
    else:
        looked_up = members.select(
            "*", F.lit(None).cast("long").alias(sk), F.lit(None).cast("timestamp").alias("created_at"),
            F.lit(None).cast("timestamp").alias("_t_stamp"),
        )
    looked_up = looked_up.checkpoint(eager=True)

    existing = (
        looked_up.filter(F.col(sk).isNotNull())
        .filter(F.col(spec.stamp).isNotNull() & (F.col("_t_stamp").isNull() | (F.col(spec.stamp) > F.col("_t_stamp"))))
        .withColumn("updated_at", _run_time(F.col("_last_run"), cutoffs))
        .select(*out_cols)
    )
    new = looked_up.filter(F.col(sk).isNull()).drop(sk, "created_at", "_t_stamp")
    keyed = assign_surrogate_keys(new, ["_first_run", "_inferred", *keys], sk, max_surrogate_key(target, sk)).select(
        *keys, *attrs, sk,
        _run_time(F.col("_first_run"), cutoffs).alias("created_at"),
        _run_time(F.col("_last_run"), cutoffs).alias("updated_at"),
    )
    if target is None:
        wh.create(spec.table, keyed.select(*out_cols), keys, rows=looked_up.count())
        return LoadReport(spec.table, inserted=wh.read(spec.table).count(), created=True)
    tagged = existing.withColumn("_action", F.lit("update")).unionByName(keyed.withColumn("_action", F.lit("insert")))
    tagged = tagged.checkpoint(eager=True)
    counts = {r["_action"]: r["n"] for r in tagged.groupBy("_action").agg(F.count("*").alias("n")).collect()}
    if counts:
        wh.upsert(spec.table, tagged.drop("_action"), keys)
    return LoadReport(spec.table, inserted=counts.get("insert", 0), updated=counts.get("update", 0))


def lookup_dimensions(
    facts: DataFrame,
    wh: Warehouse,
    lookups: Sequence[DimensionLookup],
    as_of: Column | None = None,
) -> DataFrame:
    """Left-join each dimension on its (fact column, dimension column) pairs, adding its key.

    Facts whose member is unknown keep a NULL key; facts never multiply since
    a dimension holds one row per natural key. With ``as_of``, only members
    created at or before that time match.
    """
    out = facts
    for i, lk in enumerate(lookups):
        dim = wh.read(lk.table)
        alias = f"_d{i}"
        dim_cols = [d for _, d in lk.join_keys]
        if dim is None:
            out = out.withColumn(lk.surrogate_key, F.lit(None).cast("long"))
            continue
        d = dim.select(*[F.col(c).alias(f"{alias}_{c}") for c in dim_cols], F.col(lk.surrogate_key),
                       F.col("created_at").alias(f"{alias}_created"))
        cond = None
        for fact_col, dim_col in lk.join_keys:
            clause = F.col(fact_col) == F.col(f"{alias}_{dim_col}")
            cond = clause if cond is None else cond & clause
        if as_of is not None:
            cond = cond & (F.col(f"{alias}_created") <= as_of)
        out = out.join(d, cond, "left").drop(*[f"{alias}_{c}" for c in dim_cols], f"{alias}_created")
    return out


def correct_fact(wh: Warehouse, spec: FactSpec, source: DataFrame, columns: Sequence[str]) -> int:
    """Put ``columns`` of the source rows that facts came from in place of the stored ones; returns how many changed.

    For a changed typing rule: no row is newer, so the normal load would leave the fact as it is. A fact's source is the
    row with its key and stamp, by the tie-break the last of them. Nothing else of the fact changes.
    """
    keys, fact = list(spec.keys), wh.read(spec.table)
    order = F.struct(*(F.col(c) for c in spec.tie_break if c in source.columns), *columns)
    latest = source.groupBy(*keys, spec.stamp).agg(F.max_by(F.struct(*columns), order).alias("_new"))
    # Only the columns that are compared are shuffled for all facts.
    stored = fact.select(*keys, spec.stamp, F.struct(*columns).alias("_stored"))
    new = stored.join(latest, [*keys, spec.stamp]).where("NOT _stored <=> _new").drop("_stored").checkpoint(eager=True)
    changed = possible_matches(fact, new, keys, new.count()).join(new, [*keys, spec.stamp])
    changed = changed.withColumns({c: F.col(f"_new.{c}") for c in columns}).select(*fact.columns).checkpoint(eager=True)
    wh.upsert(spec.table, changed, keys)
    return changed.count()


def loaded_versions(wh: Warehouse, spec: FactSpec, source: DataFrame, runs: Sequence[str]) -> DataFrame:
    """The row of each fact key that each of ``runs`` is going to load, with the run's number from 1 as ``_run``."""
    cutoffs, keys = sorted(micros_of(r) for r in runs), list(spec.keys)
    mark = effective_mark(wh.read(spec.table), spec.stamp, None)
    rows = _visible_changes(source, spec.stamp, mark, cutoffs, spec.stamped_by_runs)
    latest = F.max_by(F.struct(*(c for c in spec.columns if c not in keys)), _order_struct(rows, spec.stamp, spec.tie_break))
    return rows.groupBy(*keys, "_run").agg(latest.alias("_row")).select(*keys, "_run", "_row.*")


def named_members(versions: DataFrame, lookup: DimensionLookup) -> DataFrame:
    """The members that facts name, with the first run that loads such a fact; ``versions`` is from ``loaded_versions``."""
    pairs = [F.col(fact_col).alias(dim_col) for fact_col, dim_col in lookup.join_keys]
    return versions.dropna(subset=[fact_col for fact_col, _ in lookup.join_keys]).groupBy(*pairs).agg(F.min("_run").alias("_named_run"))


def fact_changes(wh: Warehouse, spec: FactSpec, source: DataFrame, runs: Sequence[str]) -> DataFrame:
    """What each of ``runs`` is going to change in the stored fact; call it between the dimension loads and the fact load.

    One row per run (``run_at``) and fact key that is new or differs from the row before in any column but the stamp:
    ``change`` ('insert' or 'update'), ``changed_columns`` and the fact's columns after the load. NULL equals only NULL.
    """
    cutoffs, keys = sorted(micros_of(r) for r in runs), list(spec.keys)
    loaded = loaded_versions(wh, spec, source, runs).withColumn("run_at", _run_time(F.col("_run"), cutoffs))
    facts = lookup_dimensions(loaded, wh, spec.lookups, as_of=F.col("run_at"))
    target = wh.read(spec.table)
    if target is not None:
        replaced = target.join(loaded.select(*keys), keys, "left_semi").withColumns({"_run": F.lit(0), "run_at": F.lit(None).cast("timestamp")})
        facts = facts.unionByName(replaced)
    columns = [c for c in (*spec.columns, *(lk.surrogate_key for lk in spec.lookups)) if c not in keys and c != spec.stamp]
    # A key has at most one row for each run.
    facts = facts.withColumn("_before", F.lag(F.struct(*columns)).over(Window.partitionBy(*keys).orderBy("_run")))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in columns)))
    new = F.col("_before").isNull()
    return (
        facts.withColumn("change", F.when(new, F.lit("insert")).otherwise(F.lit("update")))
        .withColumn("changed_columns", F.when(new, F.array().cast("array<string>")).otherwise(differing))
        .where((F.col("_run") > 0) & (new | (F.size("changed_columns") > 0)))
        .select("run_at", *keys, "change", "changed_columns", *columns)
    )


def load_fact(
    wh: Warehouse,
    spec: FactSpec,
    changes: DataFrame,
    runs: Sequence[str],
    since: str | None = None,
) -> LoadReport:
    """Load changed facts: latest row per fact key, dimension keys looked up, merged if newer."""
    cutoffs = sorted(micros_of(r) for r in runs)
    keys = list(spec.keys)
    target = wh.read(spec.table)
    mark = effective_mark(target, spec.stamp, since)
    rows = _visible_changes(changes, spec.stamp, mark, cutoffs, spec.stamped_by_runs)
    attrs = [c for c in spec.columns if c not in keys]
    latest, n = _latest_with_runs(rows, keys, attrs, spec.stamp, spec.tie_break), rows.count()
    if target is not None:
        # Before the lookups, which would shuffle the rows away from their keys.
        few = n <= FEW_ROWS
        stored = target if few else possible_matches(target, rows, keys, n)
        latest = merge_changes(stored, latest, keys, spec.stamp, few)
    as_of = None
    if len(cutoffs) > 1:
        latest = latest.withColumn("_run_time", _run_time(F.col("_last_run"), cutoffs))
        as_of = F.col("_run_time")
    looked_up = lookup_dimensions(latest, wh, spec.lookups, as_of)
    columns = [*spec.columns, *(lk.surrogate_key for lk in spec.lookups)]
    if target is None:
        wh.create(spec.table, looked_up.select(*columns), keys, rows=n)
        return LoadReport(spec.table, inserted=wh.read(spec.table).count(), created=True)
    changes_set = looked_up.select(*columns, "_action").checkpoint(eager=True)
    counts = {r["_action"]: r["n"] for r in changes_set.groupBy("_action").agg(F.count("*").alias("n")).collect()}
    if counts:
        wh.upsert(spec.table, changes_set.drop("_action"), keys)
    return LoadReport(spec.table, inserted=counts.get("insert", 0), updated=counts.get("update", 0))
