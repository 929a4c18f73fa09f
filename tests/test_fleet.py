"""Fleet reports, producer runs and the file gate on small hand-made cases."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tidewater.operators import fleet
from tidewater.plans import events, trip_reports
from tidewater.sources.schemas import RAW_TRIPS
from tidewater.streaming import file_gate, producers

ZONES = [(1, "north"), (2, "south")]


def at(text):
    return dt.datetime.fromisoformat(f"2019-04-{text}")


def trips(spark, rows):
    """Valid raw trips from (zone, pickup, dropoff, passengers)."""
    full = [{"vendor_id": 1, "pickup_at": start, "dropoff_at": end, "passenger_count": riders, "trip_distance": 1.0,
             "pickup_zone_id": zone, "dropoff_zone_id": 1, "total_amount": 9.0} for zone, start, end, riders in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in RAW_TRIPS.names) for row in full], RAW_TRIPS)


def test_peaks_carry_trips_over_midnight_and_skip_copies(spark):
    rides = [(1, at("01T23:00"), at("02T01:00"), 1), (1, at("02T00:30"), at("02T02:00"), 1), (1, at("02T01:00"), at("02T03:00"), 1),
             (1, at("02T00:30"), at("02T02:00"), 1), (2, at("01T22:00"), at("02T00:00"), 1), (9, at("05T10:00"), at("05T10:00"), 1)]
    found = fleet.peak_trips_in_progress(trips(spark, rides), spark.createDataFrame(ZONES, "zone_id long, borough string"))
    assert {tuple(r) for r in found.collect()} == {
        (dt.date(2019, 4, 1), "north", 1, at("01T23:00")), (dt.date(2019, 4, 2), "north", 2, at("02T00:30")),
        (dt.date(2019, 4, 1), "south", 1, at("01T22:00"))}


def test_forecast_beats_last_week_and_never_looks_ahead(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw, zones = trip_reports._valid(spark, data_dir), trip_reports._zones(spark, data_dir)
    whole = fleet.zone_demand_forecast(raw, zones, trip_reports.FORECAST_FROM).cache()
    errors = fleet.forecast_errors(whole).first()
    assert whole.count() == zones.count() * 168 and errors["forecast_error"] <= errors["repeated_week_error"] * 2 / 3
    earlier = fleet.zone_demand_forecast(raw.where("pickup_at < '2019-04-24'"), zones, trip_reports.FORECAST_FROM)
    columns = ["zone_id", "hour_start", "forecast_trips"]
    assert sorted(map(tuple, whole.select(columns).collect())) == sorted(map(tuple, earlier.select(columns).collect()))
    counted = raw.where("pickup_at >= '2019-04-24' and pickup_at < '2019-05-01'").join(zones.withColumnRenamed("zone_id", "pickup_zone_id"), "pickup_zone_id")
    assert whole.agg({"actual_trips": "sum"}).first()[0] == counted.count()
    nothing = fleet.zone_demand_forecast(raw.limit(0), zones, trip_reports.FORECAST_FROM)
    assert nothing.where("forecast_trips = 0 and actual_trips = 0").count() == whole.count()
    whole.unpersist()


def messages(spark, values):
    rows = [(b"north", v if isinstance(v, bytes) else json.dumps(v).encode(), at(f"{n + 1:02}T00:00")) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, timestamp timestamp")


def event(number, pickup):
    return {"trip_id": number, "status": "completed", "zone": "north", "passenger_count": 1, "amount": 5.0, "pickup_datetime": f"2019-04-{pickup}"}


def test_runs_join_over_full_hours_at_exactly_the_gap(spark):
    first = [event(n, f"01T23:59:{40 + n}") for n in range(1, 20)]
    sent = [*first, event(20, "02T00:00:09"), first[0], event(3, "02T05:00:00"), event(3, "02T05:00:10"), event(99, "02T05:00:21")]
    rows = [tuple(r) for r in producers.producer_runs(messages(spark, sent)).orderBy("session_start").collect()]
    assert rows == [
        (at("01T23:59:41"), at("02T00:00:09"), 20, 1, []),
        (at("02T05:00:00"), at("02T05:00:10"), 2, 2, [n for n in range(1, 21) if n != 3]),
        (at("02T05:00:21"), at("02T05:00:21"), 1, 0, []),
    ]


def test_fields_are_listed_by_type(spark, scratch_dir):
    # Made-up messages: repeated fields, also inside an object, and texts that are no objects.
    sent = [b'{"trip_id":1,"trip_id":"1","trip_id":2,"x\\u0079":null}', b'{"xy":{"q":1,"q":[2]}, "XY":[1], "ok":true}', b"[1]", b'{"a":', b"\xff"]
    messages(spark, sent).write.parquet(f"{scratch_dir}/trip_messages.parquet")
    rows = {(r["field"], r["json_type"]): r["messages"] for r in events.topic_field_inventory(spark, scratch_dir).collect()}
    absent = {(name, "absent"): 2 for name in ("status", "zone", "passenger_count", "amount", "pickup_datetime")}
    assert rows == {**absent, ("trip_id", "absent"): 1, ("trip_id", "number"): 1, ("trip_id", "string"): 1, ("xy", "null"): 1,
                    ("xy", "object"): 1, ("XY", "array"): 1, ("ok", "boolean"): 1}


def test_files_pass_the_gate_whole_or_not_at_all(spark, scratch_dir):
    def arrive(day, bad, rows=20):
        ride = [(1, at(f"{day}T10:00"), at(f"{day}T11:00"), 0 if n < bad else 1) for n in range(rows)]
        trips(spark, ride).coalesce(1).write.parquet(f"{scratch_dir}/incoming/{day}")

    def run():
        verdicts = file_gate.ingest_through_gate(spark, f"{scratch_dir}/incoming", f"{scratch_dir}/gate")
        return sorted((r["pickup_date"].day, r["row_count"], r["accepted"], tuple(r["failed_expectations"])) for r in verdicts.collect())

    arrive("01", 1), arrive("02", 2)
    first = [(1, 20, True, ()), (2, 20, False, ("passengers_positive",))]
    assert run() == first and run() == first
    arrive("03", 0)
    assert run() == [*first, (3, 20, True, ())]
    accepted, held = (read(spark, f"{scratch_dir}/gate") for read in (file_gate.accepted_rows, file_gate.held_back_rows))
    assert accepted.count() == 40 and held.count() == 20 and accepted.where("_ingested_at is null").count() == 0


def test_large_files_do_not_share_a_task_with_many_small_ones(spark, scratch_dir):
    rides = spark.range(300_000, numPartitions=1).select(*[
        (F.rand() + 1 if c.name in ("trip_distance", "total_amount") else F.lit(1) if c.name == "passenger_count"
         else F.lit("2019-04-01") if c.name == "pickup_at" else F.lit(None)).cast(c.dataType).alias(c.name) for c in RAW_TRIPS])
    for n in range(3):
        rides.write.parquet(f"{scratch_dir}/incoming/large-{n}")
    rides.limit(60).repartition(60).write.parquet(f"{scratch_dir}/incoming/small")
    assert file_gate.ingest_through_gate(spark, f"{scratch_dir}/incoming", f"{scratch_dir}/gate").where("row_count = 300000").count() == 3
    stored = file_gate.accepted_rows(spark, f"{scratch_dir}/gate").where("_source_file like '%large%'")
    assert stored.select(F.input_file_name()).distinct().count() == 3
