"""A topic that comes in numbered deliveries: landing them one by one, and telling what came late.

Each delivery is drained by a stream of its own, so the job can stop after any of them and
resume with the next. The latest pickup time that a delivery landed is stored beside the
table. All lateness is judged by these marks and not by the order of messages inside a
delivery, so a restart or another file order changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.schemas import TRIP_EVENT
from tidewater.streaming.landing import LandingPaths, land_trip_events

LATENESS = "10 minutes"
WINDOW = "15 minutes"


def _stored(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_EVENT.fields)
    return spark.read.schema(
        f"{fields}, topic string, partition int, offset long, outcome string, delivery int"
    ).parquet(paths.messages)


def land_delivery(spark: SparkSession, messages: DataFrame, number: int, paths: LandingPaths) -> None:
    """Lands what is new in delivery ``number`` and stores the latest pickup time that it landed."""
    land_trip_events(messages, paths, number)
    landed = _stored(spark, paths).where((F.col("delivery") == number) & (F.col("outcome") == "landed"))
    (landed.agg(F.max("pickup_datetime").alias("latest")).withColumn("delivery", F.lit(number))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(f"{paths.root}/marks"))


def latest_before(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    """Per delivery the latest pickup time landed by the earlier ones; NULL for the first."""
    marks = spark.read.schema("latest timestamp_ntz, delivery int").parquet(f"{paths.root}/marks")
    earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    return marks.select("delivery", F.max("latest").over(earlier).alias("latest_before"))


def messages_by_arrival(spark: SparkSession, paths: LandingPaths, lateness: str = LATENESS) -> DataFrame:
    """Every message with its delivery, whether it landed, and whether it came late.

    Late means a pickup time more than ``lateness`` before the latest one landed earlier.
    """
    landed = F.col("outcome") == "landed"
    late = F.col("pickup_datetime") < F.col("latest_before") - F.expr(f"interval {lateness}")
    given = {name: F.when(landed, F.col(name)) for name in ("trip_id", "zone", "pickup_datetime")}
    known = _stored(spark, paths).withColumns(given).join(F.broadcast(latest_before(spark, paths)), "delivery")
    return known.select("delivery", "topic", "partition", "offset", landed.alias("landed"), *given, "latest_before",
                        F.coalesce(late, F.lit(False)).alias("late"))


def punctual_zone_windows(spark: SparkSession, paths: LandingPaths, lateness: str = LATENESS, window: str = WINDOW) -> DataFrame:
    """Trips per pickup window and zone, without those whose window was over when they arrived.

    A window is over for a delivery if it ends at or before the latest pickup time landed
    earlier, less ``lateness``. Landed rows without a pickup time belong to no window.
    """
    landed = _stored(spark, paths).where("outcome = 'landed' and pickup_datetime is not null")
    timed = landed.join(F.broadcast(latest_before(spark, paths)), "delivery").withColumn("w", F.window("pickup_datetime", window))
    over = F.col("w.end") <= F.col("latest_before") - F.expr(f"interval {lateness}")
    return timed.where(~F.coalesce(over, F.lit(False))).groupBy(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "zone"
    ).agg(F.count("*").alias("trips"))
