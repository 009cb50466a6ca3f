"""Turn fields kept as rescued JSON text into columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.bronze import RESCUE_COLUMN


def promote_fields(df: DataFrame, fields: Sequence[str], rescued: str = RESCUE_COLUMN) -> DataFrame:
    """Add a string column before ``rescued`` for each of ``fields``, taken from its JSON object, and take them out there.

    A column is NULL where the field is missing or JSON null; of repeated names the first counts. Other fields stay in
    their order; if only ``_file_path`` would be left, the text becomes NULL. Rows without any of the fields keep their
    text as it is, also where it isn't a JSON object.
    """
    # A map from JSON text keeps the order of its fields, and repeated names.
    entries = F.map_entries(F.from_json(rescued, "map<string,variant>"))
    wanted = lambda e: e["key"].isin(*fields)
    value = lambda name: F.get(F.filter("_fields", lambda e: e["key"] == name), F.lit(0))["value"]
    others = F.filter("_fields", lambda e: ~wanted(e))
    # Each field becomes an object whose inside is joined, since a map can't be built with repeated names.
    inside = F.transform(others, lambda e: F.regexp_replace(F.to_json(F.create_map(e["key"], e["value"])), r"(?s)^\{|\}$", ""))
    rest = F.when(F.exists(others, lambda e: e["key"] != "_file_path"), F.concat(F.lit("{"), F.array_join(inside, ","), F.lit("}")))
    at = df.columns.index(rescued)
    return df.withColumn("_fields", entries).select(
        *df.columns[:at],
        *(F.variant_get(value(name), "$", "string").alias(name) for name in fields),
        F.when(F.coalesce(F.exists("_fields", wanted), F.lit(False)), rest).otherwise(F.col(rescued)).alias(rescued),
        *df.columns[at + 1 :],
    )
