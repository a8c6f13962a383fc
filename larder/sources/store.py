"""A folder of versioned tables with an atomic switch between versions.

Each write of a table goes to a new folder, ``<root>/<table>/v=<id>``.
Only after the data is fully written does a commit record appear under ``<root>/<table>/_commits/<version>``. It names the
folders that hold this version. Readers open the newest committed version, so they see the old table or the new one,
never a mix, and a run that fails part way leaves the previous version
current. Old versions are kept; removing them is left to retention policy.

A table can be kept by month. Each month then has a folder of its own, and a merge writes new folders only for the months whose
rows change; the next version names the old folders of all others. A reader that wants some dates opens only their months.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.schemas import conform
from larder.session import warehouse_root
from larder.sources.key_filter import KeyFilter

COMMIT = "version string, location string, month string, schema string"
UNDATED = "undated"


@dataclass(frozen=True)
class Part:
    """A folder of the current version; ``month`` (``2024-01``, or ``undated``) if the table is kept by month."""

    location: str
    month: str | None = None


@dataclass(frozen=True)
class Merge:
    """What a merge did: the ``months`` it rewrote, their rows ``before`` and ``after``, and how many rows came in.

    ``touched_before`` and ``touched_after`` are the rows of the merged keys in the whole table, with those of null keys and of
    a few other keys. Each key is there with all its rows or with none, so the two versions differ as those of the table do.
    """

    months: list[str]
    before: DataFrame
    after: DataFrame
    added: int
    replaced: int
    touched_before: DataFrame
    touched_after: DataFrame


def month_of(date: str) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, name: str = "larder") -> "TableStore":
        """The store below the session's warehouse folder."""
        return cls(spark, f"{warehouse_root(spark)}/{name}")

    def _commits(self, table: str) -> str:
        return f"{self.root}/{table}/_commits"

    def _new_location(self, table: str) -> str:
        return f"{self.root}/{table}/v={uuid.uuid4().hex}"

    def stage(self, df: DataFrame, table: str, schema=None) -> tuple[str, str]:
        """Write ``df`` as a new, not yet current, version of ``table``."""
        location = self._new_location(table)
        out = conform(df, schema) if schema is not None else df
        out.write.mode("errorifexists").parquet(location)
        return table, location

    def commit(self, staged: tuple[str, str]) -> str:
        """Make a staged version current by writing its commit record; the last commit wins, whenever its writing began."""
        table, location = staged
        self._record(table, [(location, None, None)])
        return location

    def _record(self, table: str, parts: list[tuple]) -> None:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        record = self.spark.createDataFrame([(version, *part) for part in parts], COMMIT)
        record.coalesce(1).write.mode("errorifexists").json(f"{self._commits(table)}/{version}")

    def write(self, df: DataFrame, table: str, schema=None) -> str:
        """Write ``df`` as the new version of ``table`` and make it current."""
        return self.commit(self.stage(df, table, schema))

    def _current(self, table: str) -> list:
        """The commit record's lines of the newest version; none if there is no version."""
        try:
            commits = self.spark.read.schema(COMMIT).json(f"{self._commits(table)}/*")
            newest = commits.agg(F.max("version")).first()[0]
            return commits.where(F.col("version") == newest).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise

    def parts(self, table: str) -> list[Part]:
        """The folders of the newest committed version, at most one a month."""
        return [Part(line["location"], line["month"]) for line in self._current(table) if line["location"]]

    def current_location(self, table: str) -> str | None:
        """The folder of the newest committed version, or None if there is none."""
        return next((part.location for part in self.parts(table)), None)

    def exists(self, table: str) -> bool:
        return bool(self._current(table))

    def read(self, table: str, start_date: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
        """The table, or of a table kept by month only the months that hold dates from ``start_date`` to ``end_date``.

        The months' other dates are still there: filter them as well.
        """
        first, last = (None if date is None else f"{date:%Y-%m}" for date in (start_date, end_date))

        def wanted(month: str | None) -> bool:
            if month is None or (first is None and last is None):
                return True
            return month != UNDATED and (first is None or month >= first) and (last is None or month <= last)
        return self._read(table, wanted)

    def _read(self, table: str, wanted, lines: list | None = None) -> DataFrame:
        lines = self._current(table) if lines is None else lines
        if not lines:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        schema = next((line["schema"] for line in lines if line["schema"]), None)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        locations = [line["location"] for line in lines if line["location"] and wanted(line["month"])]
        return reader.parquet(*locations) if locations else self.spark.createDataFrame([], schema)

    def write_by_month(self, df: DataFrame, table: str, schema: StructType, date: str) -> None:
        """Write ``df`` as the new version of ``table``, kept by the month of its column ``date``."""
        self._record_months(table, schema, date, self._write_months(df, table, schema, date))

    def _write_months(self, df: DataFrame, table: str, schema: StructType, date: str, in_ranges: bool = True) -> list[Part]:
        """A new folder for each month of ``df``; rows are cut into ranges, so a large month is written by many tasks.

        Without ``in_ranges`` every task writes the rows it has, which suits rows that were just read from the months' folders.
        """
        location = self._new_location(table)
        rows = conform(df, schema).withColumn("_month", month_of(date))
        if in_ranges:
            rows = rows.repartitionByRange("_month", *(F.col(name) for name in schema.names))
        rows.write.mode("errorifexists").partitionBy("_month").parquet(location)
        written = self.spark.read.schema("_month string").parquet(location).distinct().collect()
        return [Part(f"{location}/_month={line[0]}", line[0]) for line in written]

    def _record_months(self, table: str, schema: StructType, date: str, parts: list[Part]) -> None:
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
        self._record(table, [(None, None, columns), *((part.location, part.month, None) for part in parts)])

    def merge_by_month(self, updates: DataFrame, table: str, schema: StructType, key: str, date: str) -> Merge:
        """Put ``updates`` in place of the rows with the same key in a table kept by month, and add the others.

        A null key equals none, so such rows are always added. Only months that don't hold exactly the same rows afterwards
        get a new folder; without any, no new version is written. The table is scanned, but only rows of merged keys are shuffled.
        """
        names = schema.names
        updates = conform(updates, schema).checkpoint()
        rows = updates.count()
        keys = updates.select(key).where(F.col(key).isNotNull())
        merged = KeyFilter.of(keys, key, rows)
        lines = self._current(table)
        touched = merged.passing(self._read(table, lambda month: True, lines)).select(names)
        replaced = touched.join(keys, key, "left_semi").select(names).checkpoint()
        differences = (replaced.withColumn("_count", F.lit(-1)).union(updates.withColumn("_count", F.lit(1)))
                       .groupBy(names).agg(F.sum("_count").alias("_count")).where("_count <> 0"))
        months = sorted(line[0] for line in differences.select(month_of(date)).distinct().collect())
        before = self._read(table, lambda month: month in months, lines)
        known = replaced.select(key).distinct()
        if months:
            kept = merged.others(before).select(names).union(merged.passing(before).join(known, key, "left_anti").select(names))
            others = [Part(line["location"], line["month"]) for line in lines if line["location"] and line["month"] not in months]
            self._record_months(table, schema, date, others + self._write_months(
                kept.union(updates.where(month_of(date).isin(months))), table, schema, date, in_ranges=False))
        count = known.count()
        lines = self._current(table)
        after = self._read(table, lambda month: month in months, lines)
        return Merge(months, before, after, rows - count, count,
                     touched, merged.passing(self._read(table, lambda month: True, lines)).select(names))
