"""Data-quality rules: drop rows that break them, or fail the load.

A rule is a SQL boolean expression. A row passes only when the rule is TRUE;
FALSE and NULL both count as a violation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.values import utc_date


class ExpectationFailed(RuntimeError):
    """A fail rule was broken; nothing was written for the failing batch."""

    def __init__(self, rule: str, violations: int | None = None, first_failing_date=None, detail: str = ""):
        self.rule = rule
        self.violations = violations
        self.first_failing_date = first_failing_date
        msg = f"expectation {rule} failed"
        if violations is not None:
            msg += f": {violations} violating rows"
        if first_failing_date is not None:
            msg += f", first failing batch {first_failing_date}"
        if detail:
            msg += f" ({detail})"
        super().__init__(msg)


def passes(rule: str) -> Column:
    """TRUE exactly when the rule holds; NULL counts as broken."""
    return F.coalesce(F.expr(rule), F.lit(False))


def expect_or_drop(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Keep rows passing every rule."""
    keep = F.lit(True)
    for rule in rules.values():
        keep = keep & passes(rule)
    return df.filter(keep)


def rule_counts(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """(rule, row_count): violations per rule, plus a ``kept`` row.

    One aggregation pass with partial aggregation; a row can break several rules.
    """
    keep = F.lit(True)
    aggs = []
    for name, rule in rules.items():
        aggs.append(F.count_if(~passes(rule)).alias(name))
        keep = keep & passes(rule)
    aggs.append(F.count_if(keep).alias("kept"))
    wide = df.agg(*aggs)
    names = list(rules) + ["kept"]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stacked}) as (rule, row_count)").select(
        "rule", F.col("row_count").cast("bigint")
    )


def rule_report(df: DataFrame, rule_name: str, rule: str, stamp: str = "_ingested_at") -> DataFrame:
    """One row: violations and the earliest UTC date of a violating row."""
    broken = ~passes(rule)
    return df.agg(
        F.count_if(broken).cast("bigint").alias("violations"),
        F.min(F.when(broken, utc_date(stamp))).alias("first_failing_date"),
    ).select(F.lit(rule_name).alias("rule"), "violations", "first_failing_date")


def expect_or_fail(df: DataFrame, rule_name: str, rule: str) -> None:
    """Raise ``ExpectationFailed`` if any row breaks the rule.

    A separate action run before the write: a rule folded into the write's plan
    can be optimized away or bypassed by later filters and joins.
    """
    if df.filter(~passes(rule)).limit(1).count() > 0:
        raise ExpectationFailed(rule_name)
