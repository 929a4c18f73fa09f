"""Incremental lakehouse: each batch replaces its pickup days and brings all gold tables up to date.

Silver rows, their sums per day and the gold totals are stored per batch. A table of the
days that each batch brought comes last and makes the batch visible, so a run that stops
before leaves everything as it was, and is simply run again. The rows of a day are those of
the last batch that brought it, even if none of them passed the silver rules.

The gold totals change by difference: the old sums of the batch's days are taken out and the
new ones put in. Unchanged days are neither read nor written again, and amounts are summed in
decimal, so nothing drifts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.cleaning import silver_rows

GROUPS = ["trip_date", "pickup_hour", "trip_category"]
TABLES = {"fct_daily_revenue": "trip_date", "fct_hourly_revenue": "pickup_hour", "fct_trip_summary": "trip_category"}
SUMS = {"trips": "long", "revenue": "decimal(38,6)", "distance": "decimal(38,6)"}
SUM_COLUMNS = ", ".join(f"{name} {kind}" for name, kind in SUMS.items())


class GoldBatches:
    """The tables of an incremental lakehouse under one root folder. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def days(self) -> DataFrame:
        """The last batch of every pickup date."""
        loads = self.spark.read.schema("trip_date date, batch int").parquet(f"{self.root}/days")
        return loads.groupBy("trip_date").agg(F.max("batch").alias("batch"))

    def last_batch(self) -> int:
        """The number of the last complete batch; 0 before the first."""
        try:
            return self.spark.read.schema("batch int").parquet(f"{self.root}/days").agg(F.max("batch")).first()[0] or 0
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0

    def _write(self, rows: DataFrame, table: str, batch: int, *partitions: str) -> None:
        rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{self.root}/{table}/batch={batch}")

    def silver(self) -> DataFrame:
        """The current silver rows; whole folders of replaced days are skipped."""
        stored = self.spark.read.option("mergeSchema", "false").parquet(f"{self.root}/silver")
        return stored.join(F.broadcast(self.days()), ["trip_date", "batch"]).drop("batch")

    def _day_sums(self) -> DataFrame:
        return self.spark.read.schema(
            f"pickup_hour long, trip_category string, {SUM_COLUMNS}, batch int, trip_date date").parquet(f"{self.root}/sums")

    def _totals(self, batch: int) -> DataFrame:
        totals = self.spark.read.schema(f"table_name string, group_value string, {SUM_COLUMNS}, batch int")
        return totals.parquet(f"{self.root}/totals").where(F.col("batch") == batch)

    def apply(self, raw: DataFrame) -> int:
        """Loads a batch of raw trips; returns its number."""
        last = self.last_batch()
        batch = last + 1
        rows = silver_rows(raw).withColumn("trip_date", F.col("pickup_at").cast("date"))
        self._write(rows.hint("rebalance", "trip_date"), "silver", batch, "trip_date")
        stored = self.spark.read.schema(rows.schema).parquet(f"{self.root}/silver/batch={batch}")
        sums = stored.groupBy(*GROUPS).agg(
            F.count("*").alias("trips"),
            *[F.sum(F.col(column).cast("decimal(18,6)")).cast(SUMS[name]).alias(name)
              for name, column in (("revenue", "total_amount"), ("distance", "trip_distance"))])
        self._write(sums.coalesce(1), "sums", batch, "trip_date")
        changed = raw.select(F.col("pickup_at").cast("date").alias("trip_date")).where("trip_date is not null").distinct()
        difference = self._day_sums().where(F.col("batch") == batch).select(*GROUPS, *SUMS)
        if last:
            replaced = self.days().join(changed, "trip_date", "left_semi")
            old = self._day_sums().join(F.broadcast(replaced), ["trip_date", "batch"])
            difference = difference.unionByName(old.select(*GROUPS, *[(-F.col(name)).alias(name) for name in SUMS]))
        groups = F.array(*[F.struct(F.lit(table).alias("table_name"), F.col(group).cast("string").alias("group_value"))
                           for table, group in TABLES.items()])
        totals = difference.select(F.inline(groups), *SUMS)
        if last:
            totals = totals.unionByName(self._totals(last).drop("batch"))
        summed = totals.groupBy("table_name", "group_value").agg(*[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()])
        self._write(summed.where("trips > 0").coalesce(1), "totals", batch)
        self._write(changed.coalesce(1), "days", batch)
        return batch

    def gold(self, batch: int) -> DataFrame:
        """The three gold tables as they were after a batch, one row per group."""
        revenue, distance = F.col("revenue").cast("double"), F.col("distance").cast("double")
        return self._totals(batch).select(
            "batch", "table_name", "group_value", F.col("trips").alias("total_trips"), revenue.alias("total_revenue"),
            (revenue / F.col("trips")).alias("avg_fare"),
            F.when(F.col("table_name") != "fct_daily_revenue", distance / F.col("trips")).alias("avg_distance"),
        )
