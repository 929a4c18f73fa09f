"""Reports over landed trip events and stateful aggregates on the message stream.

Batch reports read the landing table. Stream aggregates keep their state in the
query checkpoint, so a restart neither loses nor double-counts messages; their
complete result is rewritten by each micro-batch (a failed batch is re-run on
restart, rewriting it again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.money import exact_avg, exact_sum, round_half_away, share_pct
from tidewater.functions.shop import clean_text
from tidewater.functions.trips import epoch_micros_ntz
from tidewater.functions.messages import decode_messages

WINDOW = "15 minutes"
LATE_AFTER_SECONDS = 600


def zone_trip_report(landed: DataFrame) -> DataFrame:
    """Per zone as landed: trips, mean amount (cancelled included) and completed trips."""
    return landed.groupBy("zone").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_avg("amount").alias("avg_fare"),
        F.count_if(F.col("status") == "completed").alias("completed_trips"),
    ).orderBy(F.col("total_trips").desc(), F.col("zone").asc_nulls_last())


def cancellation_rate_by_zone(landed: DataFrame) -> DataFrame:
    """Per cleaned zone (trimmed, lower-cased): trips, cancelled trips and their share."""
    cleaned = landed.select(clean_text("zone").alias("zone"), clean_text("status").alias("status")).filter(
        F.col("zone").isNotNull()
    )
    grouped = cleaned.groupBy("zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
    )
    return grouped.withColumn("cancel_pct", round_half_away(share_pct("cancelled", "trips")))


def late_trip_messages(messages: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Landed messages that reached the topic more than the limit after their pickup time.

    The pickup wall clock is read as UTC; lateness_seconds is truncated toward zero.
    Works on a batch or a streaming frame of messages (it keeps no state).
    """
    decoded = decode_messages(messages).filter(F.col("reason").isNull() & F.col("pickup_datetime").isNotNull())
    late_us = F.unix_micros("timestamp") - epoch_micros_ntz("pickup_datetime")
    return decoded.withColumn("_late_us", late_us).filter(
        F.col("_late_us") > late_after_seconds * 1_000_000
    ).select(
        "topic", "partition", "offset", "trip_id", "zone", "pickup_datetime", "timestamp",
        F.expr("_late_us div 1000000").cast("bigint").alias("lateness_seconds"),
    )


def zone_status_counts(landed: DataFrame) -> DataFrame:
    """Per (zone, status) as landed: trips and total amount (NULL when no amount)."""
    return landed.groupBy("zone", "status").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("amount").alias("total_amount")
    )


def zone_revenue_windows(landed: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per (15-minute pickup window, zone): trips, revenue and completed trips."""
    timed = landed.filter(F.col("pickup_datetime").isNotNull())
    grouped = timed.groupBy(F.window("pickup_datetime", window).alias("w"), "zone").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("amount").alias("revenue"),
        F.count_if(F.col("status") == "completed").alias("completed"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "zone", "trips", "revenue", "completed",
    )


def message_copies(messages: DataFrame) -> DataFrame:
    """One row per distinct (key, value): copies and first and last broker timestamp."""
    return messages.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def _start(writer, spark: SparkSession, state_partitions: int | None):
    """Starts a query; ``state_partitions`` sets the stateful shuffle width for its first run.

    Spark lays the state store out once, from the session's shuffle partitions at the
    first start, and keeps that layout in the checkpoint for every restart; the
    session setting is restored as soon as the query has started.
    """
    if state_partitions is None:
        return writer.start()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def run_complete(result: DataFrame, out_path: str, checkpoint: str, state_partitions: int | None = None) -> None:
    """Runs a streaming aggregate to the end of the available input.

    Each micro-batch writes the complete current result over ``out_path``; the
    aggregate's state lives in ``checkpoint``.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    _start(writer, result.sparkSession, state_partitions).awaitTermination()


def feed_reconciliation(trips: DataFrame, zones: DataFrame, messages: DataFrame) -> DataFrame:
    """Trips and revenue per day and borough in a trip file and in the event feed, side by side.

    Events count if they are completed; copies of a message count once. Both sides are first
    summed up by themselves and then stacked and summed again, so that NULL dates and boroughs
    meet and neither side has to hold a group.
    """
    boroughs = zones.select(F.col("zone_id").alias("pickup_zone_id"), clean_text("borough").alias("borough"))
    filed = trips.groupBy(F.col("pickup_at").cast("date").alias("trip_date"), "pickup_zone_id").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")).join(boroughs, "pickup_zone_id", "left")
    events = decode_messages(messages.dropDuplicates(["key", "value"])).where(
        F.col("reason").isNull() & (clean_text("status") == "completed"))
    fed = events.groupBy(F.col("pickup_datetime").cast("date").alias("trip_date"), clean_text("zone").alias("borough")).agg(
        F.count("*").alias("trips"), F.sum("amount").alias("revenue"))
    nothing = {"trips": F.lit(0).cast("long"), "revenue": F.lit(None).cast("double")}
    sides = [
        side.select("trip_date", "borough", *[(F.col(name) if own == kind else nothing[name]).alias(f"{own}_{name}")
                                              for own in ("file", "feed") for name in nothing])
        for kind, side in (("file", filed), ("feed", fed))
    ]
    both = sides[0].unionByName(sides[1]).groupBy("trip_date", "borough").agg(
        *[F.sum(name).alias(name) for name in ("file_trips", "feed_trips", "file_revenue", "feed_revenue")])
    return both.select("trip_date", "borough", "file_trips", "feed_trips",
                       (F.col("file_trips") - F.col("feed_trips")).alias("trip_gap"), "file_revenue", "feed_revenue")
