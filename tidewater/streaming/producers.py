"""What the messages of a topic tell about their producers: whole runs and the fields they send."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.messages import decode_messages, object_fields
from tidewater.sources.schemas import TRIP_EVENT_FIELDS

#: A producer run sends trips with these numbers, each following the last one within some seconds.
FIRST_TRIP, LAST_TRIP = 1, 20
RUN_GAP_SECONDS = 10
#: The session's setting that lets objects with repeated names be read.
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


def producer_runs(messages: DataFrame, gap_seconds: int = RUN_GAP_SECONDS) -> DataFrame:
    """Sessions of trip events in order of pickup time, with the trip numbers missing in each.

    Copies of a message count once. Events are put in order hour by hour; only a table with
    one row per hour is ordered as a whole, to hand over the latest event and session start.
    The gap must be shorter than an hour.
    """
    time = F.col("pickup_datetime")
    hour = F.date_diff(time.cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)
    events = decode_messages(messages.dropDuplicates(["key", "value"])).where(F.col("reason").isNull() & time.isNotNull()).groupBy(
        hour.alias("hour"), "pickup_datetime", "trip_id").agg(F.count("*").alias("n"))
    earlier_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("hour").orderBy("pickup_datetime")

    def handed_over(rows: DataFrame, column: str, name: str) -> DataFrame:
        latest = rows.groupBy("hour").agg(F.max(column).alias("latest"))
        return rows.join(latest.select("hour", F.max("latest").over(earlier_hours).alias(name)), "hour")

    follows = F.coalesce(F.lag("pickup_datetime").over(within), "time_before")
    alone = follows.isNull() | (time > follows + F.expr(f"interval {gap_seconds} seconds"))
    marked = handed_over(events, "pickup_datetime", "time_before").withColumn("alone", alone).withColumn("start", F.when(F.col("alone"), time))
    sessions = handed_over(marked, "start", "start_before").withColumn(
        "session_start", F.coalesce(F.max("start").over(within), "start_before"))
    numbered = F.col("trip_id").between(FIRST_TRIP, LAST_TRIP)
    found = sessions.groupBy("session_start", "trip_id").agg(F.sum("n").alias("n"), F.max("pickup_datetime").alias("latest")).groupBy("session_start").agg(
        F.max("latest").alias("session_end"), F.sum("n").alias("events"),
        F.coalesce(F.max(F.when(numbered, F.col("n"))), F.lit(0)).alias("runs"),
        F.collect_list(F.when(numbered, F.struct("trip_id", "n"))).alias("trips"),
    )
    complete = F.transform(F.filter("trips", lambda t: t["n"] == F.col("runs")), lambda t: t["trip_id"])
    expected = F.when(F.col("runs") > 0, F.sequence(F.lit(FIRST_TRIP), F.lit(LAST_TRIP))).otherwise(F.array().cast("array<int>"))
    return found.select("session_start", "session_end", "events", "runs", F.array_except(expected, complete).alias("missing_trip_ids"))


def field_inventory(messages: DataFrame) -> DataFrame:
    """Fields that the messages carry, by JSON type, with their number and first and last appearance.

    Messages that hold no JSON object are left out. Required fields also get a row of type
    ``absent`` for the messages lacking them. Objects inside a field may repeat names only
    while the session allows it, see :data:`REPEATED_NAMES`; their messages are left out otherwise.
    """
    required = F.array(*map(F.lit, TRIP_EVENT_FIELDS))

    def json_type(value: Column) -> Column:
        kind = F.schema_of_variant(value)
        named = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
        found = F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
        for name, plain in named.items():
            found = found.when(kind == name, plain)
        return found.when(kind.isNull(), "null").otherwise("number")

    carried = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    absent = F.transform(F.array_except(required, F.map_keys("fields")), lambda name: F.struct(name.alias("field"), F.lit("absent").alias("json_type")))
    rows = messages.select("timestamp", object_fields("value").alias("fields")).where("fields is not null")
    return rows.select("timestamp", F.inline(F.array_distinct(F.concat(carried, absent)))).groupBy("field", "json_type").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
    ).select("field", "json_type", F.col("field").isin(TRIP_EVENT_FIELDS).alias("required"), "messages", "first_timestamp", "last_timestamp")
