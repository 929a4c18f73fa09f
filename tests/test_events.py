"""Message decoding, landing with restarts, publishing round trips and stream aggregates."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions.messages import decode_messages
from tidewater.sources.schemas import TOPIC_MESSAGES
from tidewater.streaming import reports
from tidewater.streaming.outputs import event_messages, read_routed, route_by_key

TS = dt.datetime(2019, 4, 1, 12, 0, tzinfo=dt.timezone.utc)


def event(**over):
    body = {"trip_id": 1, "status": "completed", "zone": "ostermoor", "passenger_count": 2, "amount": 12.5,
            "pickup_datetime": "2019-04-01T11:00:00.000001"}
    body.update(over)
    return json.dumps(body)


def msg(value, offset, partition=0, key=b"ostermoor"):
    raw = value.encode() if isinstance(value, str) else value
    return (key, raw, "ride-events", partition, offset, TS)


def write_topic(spark, rows, path):
    spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(path)


def test_decode_reasons(spark):
    # Made-up messages covering each landing rule.
    missing = json.loads(event())
    del missing["zone"]
    rows = [
        msg(event(), 0),
        msg("not json", 1),
        msg(b"\xff\xfe garbage", 2),
        msg("[1, 2, 3]", 3),
        msg('{"trip_id": 3, "status": "compl', 4),
        msg(json.dumps(missing), 5),
        msg(event(zone=None), 6),
        msg(event(extra="x" * 50), 7),
        msg(event(amount="26.90"), 8),
        msg(event(amount="lots"), 9),
        msg(event(trip_id="7"), 10),
        msg(event(pickup_datetime="2019-04-01 11:00:00.5Z"), 11),
        msg(event(pickup_datetime="yesterday"), 12),
        (None, None, "ride-events", 0, 13, TS),
        msg(event(status=5), 14),
        msg(event(zone="Östermoor "), 15),
    ]
    out = {r["offset"]: r for r in decode_messages(spark.createDataFrame(rows, TOPIC_MESSAGES)).collect()}
    reasons = {k: v["reason"] for k, v in out.items()}
    assert reasons == {0: None, 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "missing_field",
                       6: None, 7: None, 8: None, 9: "bad_type", 10: "bad_type", 11: None, 12: "bad_type",
                       13: "not_json", 14: "bad_type", 15: None}
    assert out[8]["amount"] == 26.9
    assert out[11]["pickup_datetime"] == dt.datetime(2019, 4, 1, 11, 0, 0, 500000)
    assert out[6]["zone"] is None
    assert out[15]["zone"] == "Östermoor "


def test_decode_accepts_only_whole_objects_and_plain_values(spark):
    # Made-up messages at the edges of the landing rules.
    cases = [
        (event(amount="5d"), "bad_type"), (event(amount="1e5"), "bad_type"), (event(amount=" 5.5 "), None),
        (event(pickup_datetime="2019-04-01T11:00:00+05"), "bad_type"),
        (event(pickup_datetime="2019-04-01T11:00:00-03"), "bad_type"),
        ("\n " + event() + "\r\n", None), (event() + event(), "not_json"), (event() + "," + event(), "not_json"),
        (event() + " junk}", "not_json"),
    ]
    messages = spark.createDataFrame([msg(text, n) for n, (text, _) in enumerate(cases)], TOPIC_MESSAGES)
    reasons = {r["offset"]: r["reason"] for r in decode_messages(messages).collect()}
    assert reasons == {n: reason for n, (_, reason) in enumerate(cases)}


def test_published_messages_land_back_to_the_same_rows(spark):
    rows = [(1, "completed", "a", 2, 10.25, dt.datetime(2019, 4, 1, 0, 0, 0, 123456)),
            (2, None, None, None, None, None)]
    landed = spark.createDataFrame(
        rows, "trip_id int, status string, zone string, passenger_count int, amount double, "
              "pickup_datetime timestamp_ntz")
    published = event_messages(landed)
    as_topic = published.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"))
    back = decode_messages(as_topic)
    assert back.filter("reason is not null").count() == 0
    cols = ["trip_id", "status", "zone", "passenger_count", "amount", "pickup_datetime"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=str) == sorted(rows, key=str)


def test_zone_report_counts_exact_status(spark):
    landed = spark.createDataFrame(
        [("z", "completed", 10.0), ("z", "cancelled", 30.0), ("z", "Completed", None)],
        "zone string, status string, amount double")
    r = reports.zone_trip_report(landed).first()
    assert (r["total_trips"], r["avg_fare"], r["completed_trips"]) == (3, 20.0, 1)


def test_route_by_zone_round_trip(spark, scratch_dir):
    landed = spark.createDataFrame(
        [(1, "completed", "a b", 1, 1.0, None), (2, "completed", None, 1, 2.0, None),
         (3, "completed", "Zone", 1, 3.0, None), (4, "completed", "zone", 1, 4.0, None),
         (5, "completed", "", 1, 5.0, None)],
        "trip_id int, status string, zone string, passenger_count int, amount double, pickup_datetime timestamp_ntz")
    route_by_key(landed, f"{scratch_dir}/routed")
    back = read_routed(spark, f"{scratch_dir}/routed")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, landed.collect()), key=str)
    assert [r["trip_id"] for r in read_routed(spark, f"{scratch_dir}/routed", "zone").collect()] == [4]


def test_late_messages(spark):
    rows = [msg(event(pickup_datetime="2019-04-01T11:49:59"), 0), msg(event(pickup_datetime="2019-04-01T11:50:00"), 1)]
    late = reports.late_trip_messages(spark.createDataFrame(rows, TOPIC_MESSAGES)).collect()
    assert [(r["offset"], r["lateness_seconds"]) for r in late] == [(0, 601)]


def test_registered_run_resumes_its_landing(spark, small_data):
    from tidewater.plans import events

    first = sorted(map(tuple, events.trip_event_run(spark, small_data).collect()), key=str)
    landed = events.trip_event_landing(spark, small_data)
    times = landed.select("ingested_at").distinct().collect()
    assert sorted(map(tuple, events.trip_event_run(spark, small_data).collect()), key=str) == first
    assert events.trip_event_landing(spark, small_data).select("ingested_at").distinct().collect() == times
    assert landed.count() == sum(row[1] for row in first)


def test_stored_rows_outlive_the_next_run(spark, scratch_dir):
    from tidewater.sources.files import publish_table

    first = publish_table(spark.range(3), "numbers_kept", f"{scratch_dir}/numbers")
    second = publish_table(spark.range(5), "numbers_kept", f"{scratch_dir}/numbers")
    assert (first.count(), second.count(), spark.table("numbers_kept").count()) == (3, 5, 5)


def test_freshness_tells_stale_bronze(spark, small_data):
    from tidewater.plans import lakehouse

    loaded = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    source = f"{small_data}/taxi_trips_raw.parquet"
    lakehouse.build_bronze(spark, lakehouse.Lakehouse.in_session(spark), source, loaded)
    report = lakehouse.source_freshness_job(spark, small_data, loaded + dt.timedelta(days=30))
    assert {r["source_name"]: r["status"] for r in report.collect()}["taxi_trips_raw"] == "error"


def test_lakehouse_rerun_replaces_tables(spark, small_data, scratch_dir):
    from tidewater.plans.lakehouse import Lakehouse, lakehouse_pipeline

    source = f"{small_data}/taxi_trips_raw.parquet"
    lake = Lakehouse(f"{scratch_dir}/lake")
    runs = [sorted(map(tuple, lakehouse_pipeline(spark, source, lake, min_rows=1000).tables.collect()))
            for _ in range(2)]
    assert runs[0] == runs[1]
    counts = dict((name, n) for _, name, n in runs[0])
    assert counts["taxi_trips_raw"] == spark.read.parquet(source).count()
    assert set(counts) == {"taxi_trips_raw", "stg_taxi_trips", "fct_daily_revenue", "fct_hourly_revenue",
                           "fct_trip_summary"}
