"""Incremental loads: high-water marks, keyed upserts and histories on plain Parquet.

A stored table cannot be overwritten while it is being read, so every run writes
the merged result to a new version folder and then points the catalog table (or
the caller) at it. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.customers import customer_order_stats
from tidewater.session import delete_folder

MERGE_REPLACE = "replace"
MERGE_ACCUMULATE = "accumulate"


def rows_after_high_water(source: DataFrame, target: DataFrame | None, column: str = "order_date",
                          mark: str = "last_order_date") -> DataFrame:
    """Source rows strictly later than the target's largest ``mark``; all rows without a target.

    An existing but empty target has no mark, so nothing passes. The mark is a
    scalar subquery evaluated once.
    """
    if target is None:
        return source
    high = target.select(F.max(mark)).scalar()
    return source.filter(F.col(column) > high)


def replace_by_key(target: DataFrame, delta: DataFrame, key: str = "user_id") -> DataFrame:
    """Upsert: delta rows replace target rows with the same key; new keys are added."""
    kept = target.join(delta.select(key), key, "left_anti")
    return kept.unionByName(delta)


def accumulate_by_key(target: DataFrame, delta: DataFrame, key: str = "user_id") -> DataFrame:
    """Merges buyer stats: counts add up, first date is the earlier, last date the later."""
    t, d = target.alias("t"), delta.alias("d")
    joined = t.join(d, F.col(f"t.{key}") == F.col(f"d.{key}"), "full_outer")
    return joined.select(
        F.coalesce(F.col(f"t.{key}"), F.col(f"d.{key}")).alias(key),
        (F.coalesce(F.col("t.order_count"), F.lit(0)) + F.coalesce(F.col("d.order_count"), F.lit(0)))
        .cast("bigint").alias("order_count"),
        F.least(F.col("t.first_order_date"), F.col("d.first_order_date")).alias("first_order_date"),
        F.greatest(F.col("t.last_order_date"), F.col("d.last_order_date")).alias("last_order_date"),
    )


def snapshot_history(history: DataFrame | None, export: DataFrame, exported_on: dt.date, key: str = "id",
                     tracked: str = "status") -> DataFrame:
    """Every version of the exported rows, with the dates from and to which it was valid.

    A key without an open version opens one; a changed ``tracked`` value (NULL equals only
    NULL) closes the open version and opens a new one; anything else stays as it is, also rows
    that the export lacks. So the same export applied again changes nothing. Rows without a
    key cannot be followed and are left out. One full join compares all of it.
    """
    day, never = F.lit(exported_on).cast("date"), F.lit(None).cast("date")
    export = export.where(F.col(key).isNotNull())
    if history is None:
        return export.withColumns({"valid_from": day, "valid_to": never})
    old, new = history.where("valid_to is null").alias("old"), export.alias("new")
    there, exported = F.col(f"old.{key}").isNotNull(), F.col(f"new.{key}").isNotNull()
    changed = exported & ~F.col(f"old.{tracked}").eqNullSafe(F.col(f"new.{tracked}"))
    open_version = F.struct(*[F.col(f"old.{c}").alias(c) for c in export.columns], F.col("old.valid_from").alias("valid_from"),
                            F.when(changed, day).otherwise(never).alias("valid_to"))
    next_version = F.struct(*[F.col(f"new.{c}").alias(c) for c in export.columns], day.alias("valid_from"), never.alias("valid_to"))
    versions = F.array_compact(F.array(F.when(there, open_version), F.when(exported & (~there | changed), next_version)))
    current = old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full_outer").select(F.inline(versions))
    return history.where("valid_to is not null").unionByName(current)


class VersionedTable:
    """A table stored as numbered version folders under one root; the newest is current.

    Each version is numbered in a line of its own that is added after the data, and
    earlier lines stay; so readers always find one complete version, and a failed run
    leaves the previous one current and none of its own files behind.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions written by this object: their folders and the days of their loads.
        self._written: list[tuple[int, str, dt.date | None]] = []

    def _latest(self) -> tuple[int, str | None]:
        """Number and folder of the newest version; 0 and None if nothing was ever stored."""
        try:
            versions = self.spark.read.schema("number long, path string").json(f"{self.root}/_versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        newest = versions.orderBy(F.desc("number")).first()
        return (newest["number"], newest["path"]) if newest else (0, None)

    def current_path(self) -> str | None:
        return self._latest()[1]

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return None if path is None else self.spark.read.parquet(path)

    def write(self, df: DataFrame, loaded_on: dt.date | None = None) -> DataFrame:
        path = f"{self.root}/v-{uuid.uuid4().hex[:12]}"
        try:
            df.write.mode("errorifexists").parquet(path)
        except Exception:
            delete_folder(self.spark, path)
            raise
        number = self._latest()[0] + 1
        version = self.spark.createDataFrame([(number, path)], "number long, path string")
        version.coalesce(1).write.mode("append").json(f"{self.root}/_versions")
        self._written.append((number, path, loaded_on))
        return self.spark.read.parquet(path)

    def drop_expired(self, today: dt.date, keep_days: int = 7) -> None:
        """Removes versions that were replaced more than ``keep_days`` days before ``today``.

        Only versions written through this object are removed; those of earlier runs stay.
        """
        for version, successor in list(zip(self._written, self._written[1:])):
            if (today - successor[2]).days > keep_days:
                delete_folder(self.spark, version[1])
                self._written.remove(version)

    def stored_versions(self) -> list[int]:
        """Numbers of the versions written through this object that are still stored."""
        return [number for number, _, _ in self._written]


def incremental_order_stats(orders: DataFrame, target: VersionedTable, merge: str = MERGE_REPLACE) -> DataFrame:
    """One run of the keyed buyer stats.

    First run (no stored version): stats over all given orders. Later runs: only
    orders strictly after the stored largest last_order_date are aggregated; with
    ``merge='replace'`` their rows replace the stored rows of the same buyers, with
    ``'accumulate'`` they are merged into them. Returns the stored result.
    """
    stored = target.read()
    fresh = customer_order_stats(rows_after_high_water(orders, stored))
    if stored is None:
        merged = fresh
    elif merge == MERGE_REPLACE:
        merged = replace_by_key(stored, fresh)
    elif merge == MERGE_ACCUMULATE:
        merged = accumulate_by_key(stored, fresh)
    else:
        raise ValueError("merge must be 'replace' or 'accumulate'")
    return target.write(merged.select("user_id", "order_count", "first_order_date", "last_order_date"))
