"""Histories, versions, deliveries and replays on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.operators import cleaning, incremental, quality
from tidewater.plans import shop
from tidewater.plans.gold_batches import GoldBatches
from tidewater.sources.files import publish_table
from tidewater.sources.schemas import RAW_TRIPS, SHOP_ORDERS
from tidewater.streaming import deliveries

D, T = dt.date, dt.datetime
JULY, AUGUST = D(2018, 7, 1), D(2018, 8, 1)


def test_history_keeps_closed_versions(spark, scratch_dir):
    def export(*rows):
        return spark.createDataFrame([(i, 7, D(2018, 6, 1), status) for i, status in rows], SHOP_ORDERS)

    table = incremental.VersionedTable(spark, f"{scratch_dir}/history")
    shop.update_order_history(export((1, "placed"), (2, None), (3, "placed"), (None, "lost")), JULY, table)
    later = export((1, "shipped"), (2, None), (3, "Placed"), (4, "placed"))
    for _ in range(2):
        found = shop.update_order_history(later, AUGUST, table)
        assert sorted((r["id"], r["status"] or "", r["valid_from"], r["valid_to"] or D.max) for r in found.collect()) == [
            (1, "placed", JULY, AUGUST), (1, "shipped", AUGUST, D.max), (2, "", JULY, D.max),
            (3, "Placed", AUGUST, D.max), (3, "placed", JULY, AUGUST), (4, "placed", AUGUST, D.max)]


def test_failed_write_keeps_the_old_table(spark, scratch_dir):
    failing = spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    publish_table(spark.range(3), "kept_numbers", f"{scratch_dir}/kept")
    with pytest.raises(Exception, match="stop"):
        publish_table(failing, "kept_numbers", f"{scratch_dir}/kept")
    assert spark.table("kept_numbers").count() == 3
    publish_table(spark.range(5).withColumn("more", F.lit(1)), "kept_numbers", f"{scratch_dir}/kept")
    assert (spark.table("kept_numbers").count(), spark.table("kept_numbers").columns) == (5, ["id", "more"])
    table = incremental.VersionedTable(spark, f"{scratch_dir}/versions")
    table.write(spark.range(2), JULY)
    with pytest.raises(Exception, match="stop"):
        table.write(failing, JULY)
    assert table.read().count() == 2 and table.stored_versions() == [1]


def test_expired_versions_are_removed(spark, scratch_dir):
    table = incremental.VersionedTable(spark, f"{scratch_dir}/expiring")
    first = table.write(spark.range(1), JULY)
    table.write(spark.range(2), JULY)
    table.drop_expired(JULY + dt.timedelta(7))
    assert table.stored_versions() == [1, 2] and first.count() == 1
    table.drop_expired(JULY + dt.timedelta(8))
    assert table.stored_versions() == [2] and table.read().count() == 2


def test_stale_periods_meet_across_years(spark):
    days = [D(1970, 1, 1), D(2018, 12, 30), D(2018, 12, 30), D(2018, 12, 31), D(2019, 1, 2), D(2019, 1, 3), D(2031, 5, 1), None]
    found = quality.stale_periods(spark.createDataFrame([(d,) for d in days], "loaded_on date")).orderBy("last_loaded_at").collect()
    assert [(r["age_hours"], r["status"], r["error_from"] is None) for r in found] == [
        ((D(2018, 12, 30) - D(1970, 1, 1)).days * 24, "error", False), (48, "warn", True),
        ((D(2031, 5, 1) - D(2019, 1, 3)).days * 24, "error", False)]
    assert quality.stale_periods(spark.createDataFrame([], "loaded_on date")).count() == 0


def trips(spark, *rows):
    """Raw trips from (pickup, passengers, distance, total)."""
    return spark.createDataFrame([(1, at, at, riders, miles, 1, 1, 1, 1.0, 0.0, 0.0, total, "N") for at, riders, miles, total in rows], RAW_TRIPS)


def test_rejected_trips_name_every_broken_rule(spark):
    raw = trips(spark, (T(2019, 4, 1, 8), 1, 1.0, 5.0), (T(2019, 4, 1), None, float("nan"), None), (T(2000, 1, 1), 0, -1.0, 1000.0),
                (T(2020, 1, 1), 1, 1.0, float("nan")))
    assert [r["failed_rules"] for r in cleaning.rejected_trips(raw).collect()] == [
        ["passengers_positive", "amount_positive", "amount_below_1000"],
        ["passengers_positive", "distance_positive", "amount_below_1000", "pickup_after_2000_01_01"],
        ["amount_below_1000", "pickup_before_2020_01_01"]]


def test_batches_replace_days_and_keep_gold_exact(spark, scratch_dir):
    lake = GoldBatches(spark, f"{scratch_dir}/lake")
    one, two, three = (T(2019, 4, day, 8) for day in (1, 2, 3))

    def gold(batch):
        return {(r["table_name"], r["group_value"]): (r["total_trips"], r["total_revenue"]) for r in lake.gold(batch).collect()}

    lake.apply(trips(spark, (one, 1, 1.0, 0.1), (one, 1, 5.0, 0.2), (two, 1, 1.0, 10.0)))
    assert gold(1)["fct_hourly_revenue", "8"] == (3, 10.3)
    # The second of April loses its only valid trip; the third is new.
    for batch in (2, 3):
        lake.apply(trips(spark, (two, 0, 1.0, 10.0), (three, 1, 1.0, 7.0)))
        assert gold(batch) == {
            ("fct_daily_revenue", "2019-04-01"): (2, 0.3), ("fct_daily_revenue", "2019-04-03"): (1, 7.0),
            ("fct_hourly_revenue", "8"): (3, 7.3), ("fct_trip_summary", "short"): (2, 7.1), ("fct_trip_summary", "medium"): (1, 0.2)}
    assert sorted(r["total_amount"] for r in lake.silver().collect()) == [0.1, 0.2, 7.0]


def message(offset, key="north", **fields):
    """A topic row made up for the test; absent fields are left out of the JSON object."""
    return (key and key.encode(), json.dumps(fields).encode(), "ride-events", 0, offset, T(2019, 4, 1))


def event(offset, at, **other):
    return message(offset, trip_id=1, status="completed", zone="north", passenger_count=1, amount=1.5, pickup_datetime=at, **other)
