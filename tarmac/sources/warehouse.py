"""Named tables in the session catalog, updated by writing new folders and repointing the catalog.

Parquet cannot be updated in place and a table cannot overwrite itself while it
is read. New contents are therefore written to a fresh location, and only then
does ``ALTER TABLE ... SET LOCATION`` point the table at it: readers see the old
contents until that metadata change, and a failed write leaves the table as it
was. With a persistent catalog (Hive metastore or similar) tables survive the
session; with the in-memory catalog they live as long as the session.

A keyed table is split by a hash of its key. ``upsert`` rewrites and repoints only
the parts that hold a changed key. Parts are repointed one after another; if that
is cut off, repeating the upsert completes it.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.matching import MANY_ROWS, mark_matches
from tarmac.session import file_system, path_exists

PART = "_part"
_NEW = "__new"
FEW_ROWS = 200_000
"""Changes up to this many are sent to every task, so that the table isn't shuffled for them."""
SLICES = 4
"""Tasks that share the work on a part."""
COMPRESSION = "zstd"


def part_of(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


class Warehouse:
    """A catalog database whose tables live under one root folder, which also decides its name.

    Keyed tables aim at ``rows_per_part`` rows in a part and are split anew once parts hold four times as many.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, rows_per_part: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_part = rows_per_part
        self.database = database or f"tarmac_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        # Folders this object wrote, by table and part (None: the whole table), newest last.
        self._written: dict[tuple[str, int | None], list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/{self.database}'")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        if not self.spark.catalog.tableExists(self.name(table + _NEW)):
            return False
        # An earlier split was cut off before its last step.
        self.spark.sql(f"ALTER TABLE {self.name(table + _NEW)} RENAME TO {self.name(table)}")
        return True

    def read(self, table: str) -> DataFrame | None:
        """Current contents, or None when the table was never created."""
        return self.spark.table(self.name(table)).drop(PART) if self.exists(table) else None

    def location(self, table: str) -> str:
        return f"{self.root}/{self.database}/{table}/{uuid.uuid4().hex[:16]}"

    def create(self, table: str, df: DataFrame, keys: Sequence[str] | None = None, rows: int = 0) -> None:
        """Create the table from ``df`` (the initial load); with ``keys`` it can be upserted part by part.

        Name about how many ``rows`` a large one has, and it is written in its parts at once instead of split afterwards.
        """
        if keys is not None and rows > 4 * self.rows_per_part:
            parts = math.ceil(rows / self.rows_per_part)
            self._create(table, df.withColumn(PART, part_of(keys, parts)).hint("rebalance", PART), keys, parts)
            return
        self._create(table, df if keys is None else df.withColumn(PART, F.lit(0)), keys, 1)
        if keys is not None:
            self._fit(table, keys, self.spark.table(self.name(table)).count(), 1)

    def _create(self, table: str, df: DataFrame, keys: Sequence[str] | None, parts: int) -> None:
        location = self.location(table)
        writer = df.write.format("parquet").option("compression", COMPRESSION).option("path", location)
        if keys is None:
            writer.saveAsTable(self.name(table))
            self._note(table, None, location)
            return
        writer.partitionBy(PART).saveAsTable(self.name(table))
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('tarmac.parts' = '{parts}')")
        self._measure(table)
        for part in range(parts):
            self._note(table, part, f"{location}/{PART}={part}")

    def _measure(self, table: str) -> None:
        """Tell the catalog the table's size. Spark takes a table in parts for huge without it and never plans to broadcast it."""
        self.spark.sql(f"ANALYZE TABLE {self.name(table)} COMPUTE STATISTICS NOSCAN")

    def _fit(self, table: str, keys: Sequence[str], rows: int, parts: int) -> None:
        """Split the table anew if ``rows`` in ``parts`` of it are too many."""
        if rows <= 4 * self.rows_per_part * parts:
            return
        total = self.spark.table(self.name(table)).count()
        wanted = math.ceil(total / self.rows_per_part)
        grouped = self.spark.table(self.name(table)).withColumn(PART, part_of(keys, wanted))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table + _NEW)}")
        self._create(table + _NEW, grouped.hint("rebalance", PART), keys, wanted)
        # The tables are external: dropping one only takes its name from the catalog.
        self.spark.sql(f"DROP TABLE {self.name(table)}")
        self.spark.sql(f"ALTER TABLE {self.name(table + _NEW)} RENAME TO {self.name(table)}")

    def parts(self, table: str) -> int | None:
        """Into how many parts the table is split; None if it has no keys."""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").where("key = 'tarmac.parts'").collect()
        return int(found[0]["value"]) if found else None

    def _keyed_parts(self, table: str) -> int:
        parts = self.parts(table)
        if parts is None:
            raise ValueError(f"table {table} was created without keys")
        return parts

    def create_empty(self, table: str, df: DataFrame, keys: Sequence[str] | None = None) -> None:
        """Create the table typed like ``df`` but holding no rows."""
        self.create(table, df.limit(0), keys)

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Put ``rows`` in place of all those with equal ``keys``, or add them.

        ``keys`` are those the table was created with. Files of parts without a changed key stay as they are. ``rows``
        is read several times and may derive from the table: pass it checkpointed.
        """
        keys, name, parts = list(keys), self.name(table), self._keyed_parts(table)
        marked = rows.withColumn(PART, part_of(keys, parts))
        touched = self._touched(rows, keys, parts)
        if not touched:
            return
        current = self.spark.table(name).where(F.col(PART).isin(list(touched)))
        marked = marked.select(*current.columns)
        count = sum(touched.values())
        if count <= FEW_ROWS:
            kept = current.join(F.broadcast(rows.select(*keys)), keys, "left_anti").select(*current.columns)
            contents = kept.unionByName(marked.repartition(PART))
        else:
            untouched = None
            if count <= MANY_ROWS:  # rows that surely stay are copied without a shuffle
                matched = mark_matches(current, rows, keys, count, "_match")
                untouched, current = (matched.where(c).drop("_match") for c in ("NOT _match", "_match"))
            # One shuffle brings the rows of a key together and those of a part into few files.
            both = current.withColumn("_is_new", F.lit(False)).unionByName(marked.withColumn("_is_new", F.lit(True)))
            both = both.withColumn("_slice", F.pmod(F.hash(*keys), F.lit(SLICES))).repartition(PART, "_slice")
            replaced = F.max("_is_new").over(Window.partitionBy(PART, "_slice", *keys))
            complete = F.lit(True)
            for key in keys:  # NULL equals nothing
                complete &= F.col(key).isNotNull()
            contents = both.withColumn("_replaced", replaced & complete).where("_is_new OR NOT _replaced").select(*current.columns)
            contents = contents if untouched is None else untouched.unionByName(contents)
        self._put(table, contents, keys, touched, parts)

    def append(self, table: str, rows: DataFrame, day: str) -> None:
        """Add ``rows`` to a table split by the date column ``day``, which comes last in it.

        Days that the table already holds are left as they are, so a repeated load adds nothing twice.
        """
        name, location = self.name(table), self.location(table)
        if not self.exists(table):
            empty = self.spark.createDataFrame([], rows.schema)
            empty.write.format("parquet").option("compression", COMPRESSION).option("path", self.location(table)).partitionBy(day).saveAsTable(name)
        known = [r["partition"].split("=")[1] for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()]
        new = rows.where(~F.col(day).isin([date.fromisoformat(d) for d in known])) if known else rows
        new.hint("rebalance", day).write.option("compression", COMPRESSION).partitionBy(day).parquet(location)
        system, root = file_system(self.spark, location)
        days = [s.getPath().getName().split("=")[1] for s in system.listStatus(root) if s.isDirectory()]
        if days:
            added = " ".join(f"PARTITION ({day} = DATE'{d}') LOCATION '{location}/{day}={d}'" for d in days)
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")
            self.spark.catalog.refreshTable(name)

    def remove(self, table: str, gone: DataFrame, keys: Sequence[str]) -> None:
        """Take out the rows whose ``keys`` are in ``gone``, rewriting only the parts that may hold them."""
        keys, parts = list(keys), self._keyed_parts(table)
        touched = self._touched(gone, keys, parts)
        if touched:
            kept = self.spark.table(self.name(table)).where(F.col(PART).isin(list(touched))).join(gone.select(*keys), keys, "left_anti")
            self._put(table, kept.hint("rebalance", PART), keys, touched, parts)

    @staticmethod
    def _touched(rows: DataFrame, keys: Sequence[str], parts: int) -> dict[int, int]:
        """The parts that hold the keys of ``rows``, and how many of these belong there."""
        counts = rows.groupBy(part_of(keys, parts).alias(PART)).agg(F.count("*").alias("n")).collect()
        return {r[PART]: r["n"] for r in sorted(counts)}

    def _put(self, table: str, rows: DataFrame, keys: Sequence[str], touched: Collection[int], parts: int) -> None:
        """Write the new contents of some parts, then point the catalog at them."""
        name, location = self.name(table), self.location(table)
        counts = Observation()
        rows.observe(counts, F.count("*").alias("rows")).write.option("compression", COMPRESSION).partitionBy(PART).parquet(location)
        known = {int(r["partition"].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        for part in touched:
            folder = f"{location}/{PART}={part}"
            if not path_exists(self.spark, folder):  # no row is left
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({PART} = {part})")
                continue
            if part in known:
                self.spark.sql(f"ALTER TABLE {name} PARTITION ({PART} = {part}) SET LOCATION '{folder}'")
            else:
                self.spark.sql(f"ALTER TABLE {name} ADD PARTITION ({PART} = {part}) LOCATION '{folder}'")
            self._note(table, part, folder)
        self.spark.catalog.refreshTable(name)
        self._measure(table)
        self._fit(table, keys, counts.get["rows"], len(touched))

    def replace(self, table: str, df: DataFrame, origin: DataFrame | None = None) -> None:
        """Make ``df`` the contents of a table without keys; creates the table on first use.

        ``df`` may read the table itself: the new contents go to a new folder
        and the catalog is repointed once the write has committed. ``origin``, a few rows on what ``df`` was made from,
        is kept in the same folder, so it always belongs to the contents.
        """
        if not self.exists(table):
            self.create(table, df)
            if origin is not None:
                origin.write.parquet(self._origin(self._current_location(table)))
            return
        if self.parts(table) is not None:
            raise ValueError(f"table {table} has keys; upsert its changes")
        location = self.location(table)
        df.write.format("parquet").option("compression", COMPRESSION).mode("errorifexists").save(location)
        if origin is not None:
            origin.write.parquet(self._origin(location))
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.name(table))
        self._note(table, None, location)

    def origin(self, table: str) -> DataFrame | None:
        """What the contents were made from, as told to ``replace``; None if nothing was."""
        path = self._origin(self._current_location(table)) if self.exists(table) else None
        return self.spark.read.parquet(path) if path and path_exists(self.spark, f"{path}/_SUCCESS") else None

    def _current_location(self, table: str) -> str:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'")
        return described.first()["data_type"]

    @staticmethod
    def _origin(location: str) -> str:
        return f"{location}/_origin/rows"  # scans of the table pass over names that start with an underscore

    def _note(self, table: str, part: int | None, folder: str) -> None:
        self._written.setdefault((table.removesuffix(_NEW), part), []).append(folder)

    def remove_old_versions(self) -> int:
        """Delete the folders this object wrote and has since replaced; returns how many.

        Call it when no query still reads them. Folders of other runs are never touched.
        """
        removed = 0
        for folders in self._written.values():
            for folder in folders[:-1]:
                system, path = file_system(self.spark, folder)
                removed += bool(system.delete(path, True))
            del folders[:-1]
        return removed
