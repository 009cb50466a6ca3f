"""Keyed history tables, every version of a row with the period it held, kept up from a bronze stream or from full extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.values import timestamp_at
from tarmac.operators.history import versions
from tarmac.operators.latest import latest_per_key
from tarmac.sources.bronze import FEED_KEYS, LINE, data_columns
from tarmac.sources.warehouse import Warehouse


class HistoryFlow:
    """Applies batches of a dimension feed to its history.

    What was observed at each load is kept beside the history, since a late row can split a period in which nothing
    seemed to change. The periods of a batch's keys are worked out anew from all their observations, so neither the
    order of batches nor a repeated one changes the result. Rows with a NULL key are set aside.
    """

    def __init__(self, wh: Warehouse, feed: str):
        self.wh = wh
        self.key = FEED_KEYS[feed]
        self.table = f"silver_{feed}_history"
        self.observed = f"silver_{feed}_observed"

    def apply(self, batch: DataFrame, batch_id: int | None = None) -> None:
        columns, moment = data_columns(batch), [self.key, "_ingested_at"]
        rows = batch.where(F.col(self.key).isNotNull()).select(*columns, "_ingested_at", *LINE)
        new = latest_per_key(rows, moment, LINE)
        known = self.wh.read(self.observed)
        if known is not None:
            new = new.checkpoint()
            new = latest_per_key(known.join(new.select(self.key).distinct(), self.key, "left_semi").unionByName(new), moment, LINE)
        new = new.checkpoint()
        periods = versions(new, [self.key], "_ingested_at", columns)
        for table, contents in ((self.observed, new), (self.table, periods)):
            if self.wh.exists(table):
                self.wh.upsert(table, contents, [self.key])
            else:
                self.wh.create(table, contents, [self.key])

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Process the available backlog and stop."""
        query = stream.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def apply_extract(wh: Warehouse, table: str, extract: DataFrame, key: str, moment: str | datetime) -> None:
    """Bring a history up to a full list of the rows that exist at ``moment``.

    For senders that mark no changes: a row that is new or has other values opens a version, and the version before it
    ends, as does that of a row no longer listed. Apply extracts in order of time; repeating the last one changes nothing.
    Rows with a NULL key are set aside; of several rows with one key the greatest counts.
    """
    columns, now, still = extract.columns, timestamp_at(moment), F.lit(None).cast("timestamp")
    listed = extract.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(*columns)).alias("_listed"))
    opened = lambda rows: rows.select("_listed.*", now.alias("valid_from"), still.alias("valid_to"))
    keys = [key, "valid_from"]
    if not wh.exists(table):
        wh.create(table, opened(listed), keys)
        return
    held = wh.read(table).where("valid_to IS NULL").select(F.col(key).alias("_key"), F.struct(*columns).alias("_held"), "valid_from")
    changed = held.join(listed, "_key", "full").where(~F.col("_held").eqNullSafe(F.col("_listed"))).checkpoint()
    ended = changed.where(F.col("_held").isNotNull()).select("_held.*", "valid_from", now.alias("valid_to"))
    wh.upsert(table, ended.unionByName(opened(changed.where(F.col("_listed").isNotNull()))), keys)
