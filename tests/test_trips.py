"""Trip rules, derived fields, gold reports and numbering, on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.money import round_decimal_form, round_half_away
from tidewater.functions.trips import duration_minutes, is_rush_hour, pickup_hour, trip_category
from tidewater.operators import cleaning, numbering, revenue
from tidewater.plans import trip_reports
from tidewater.sources.schemas import RAW_TRIPS

T0 = dt.datetime(2019, 4, 10, 8, 0, 0)


def trip(pickup=T0, dropoff=None, passengers=1, distance=1.0, total=10.0, zone=1, dropoff_zone=2,
         payment=1, tip=0.0):
    dropoff = dropoff if dropoff is not None else pickup + dt.timedelta(minutes=10)
    return (1, pickup, dropoff, passengers, distance, zone, dropoff_zone, payment, total, tip, 0.0, total, "N")


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIPS)


def test_positive_and_fare_rules(spark):
    rows = [trip(total=t) for t in (None, 0.0, 0.01, 999.99, 1000.0)]
    kept = cleaning.valid_trips(frame(spark, rows)).select("total_amount").collect()
    assert sorted(r[0] for r in kept) == [0.01, 999.99]


def test_pickup_date_bounds_are_strict(spark):
    times = [dt.datetime(2000, 1, 1, 23, 59, 59), dt.datetime(2000, 1, 2), dt.datetime(2019, 12, 31, 23, 59, 59),
             dt.datetime(2020, 1, 1)]
    kept = cleaning.pickup_date_range(frame(spark, [trip(pickup=t) for t in times])).collect()
    assert sorted(r["pickup_at"] for r in kept) == times[1:3]


def test_trip_category_edges(spark):
    df = spark.createDataFrame([(1.99,), (2.0,), (9.99,), (10.0,), (None,)], "d double")
    got = [r[0] for r in df.select(trip_category("d")).collect()]
    assert got == ["short", "medium", "medium", "long", "long"]


def test_rush_hours(spark):
    times = ["06:59", "07:00", "09:59", "10:00", "16:59", "17:00", "19:59", "20:00", None]
    df = spark.createDataFrame([(None if t is None else dt.datetime(2019, 4, 1, int(t[:2]), int(t[3:])),)
                                for t in times], "ts timestamp_ntz")
    got = [r[0] for r in df.select(is_rush_hour(pickup_hour("ts"))).collect()]
    assert got == [False, True, True, False, False, True, True, False, False]


def test_duration_counts_minute_boundaries(spark):
    d = dt.datetime
    pairs = [(d(2019, 4, 1, 10, 0, 59), d(2019, 4, 1, 10, 1, 0)), (d(2019, 4, 1, 10, 0, 0), d(2019, 4, 1, 10, 0, 59)),
             (d(2019, 4, 1, 10, 1, 0), d(2019, 4, 1, 10, 0, 59)), (d(2019, 4, 1, 10, 0, 0), None)]
    df = spark.createDataFrame(pairs, "pickup_at timestamp_ntz, dropoff_at timestamp_ntz")
    got = [r[0] for r in df.select(duration_minutes()).collect()]
    assert got == [1, 0, -1, None]


def test_rounding_forms(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (0.125,), (-0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x")).collect()] == [1.0, 0.28, 0.13, -0.13]
    assert df.select(round_decimal_form("x")).first()[0] == 1.01


def test_repeats_count_in_silver_and_enriched_but_once_in_category_job(spark):
    rows = [trip(total=12.0), trip(total=12.0), trip(total=1500.0)]
    raw = frame(spark, rows)
    assert cleaning.silver_rows(raw).count() == 2
    assert cleaning.enriched_trips(raw).count() == 3
    assert cleaning.category_trips(raw).count() == 2


def test_trip_summary_shares_are_not_forced_to_100(spark):
    rows = [trip(distance=1.0, total=10.0), trip(distance=5.0, total=10.0), trip(distance=20.0, total=10.0)]
    out = revenue.trip_summary(cleaning.silver_rows(frame(spark, rows))).collect()
    assert [r["revenue_pct"] for r in out] == [33.33, 33.33, 33.33]
    assert {r["trip_category"] for r in out} == {"short", "medium", "long"}


def test_gold_trips_sum_to_silver_count(spark, small_data):
    from tidewater.sources.files import read_table

    silver = cleaning.silver_rows(read_table(spark, small_data, "taxi_trips_raw"))
    n = silver.count()
    for report in (revenue.daily_revenue, revenue.hourly_revenue, revenue.trip_summary):
        assert report(silver).agg(F.sum("total_trips")).first()[0] == n


def test_dense_ids_are_one_to_n(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") % 13)
    ids = numbering.dense_ids(df.filter("x <> 3"), "row_id")
    n = df.filter("x <> 3").count()
    stats = ids.agg(F.min("row_id"), F.max("row_id"), F.count_distinct("row_id"), F.count("*")).first()
    assert tuple(stats) == (1, n, n, n)


def test_rank_within_matches_row_number(spark):
    """Brute force: ranks from the range-partitioned helper equal a plain window's."""
    from pyspark.sql import Window

    df = spark.range(0, 2000, numPartitions=5).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 211).cast("double").alias("v"), "id"
    )
    ranked = numbering.rank_within(df, ["g"], [F.col("v").desc(), F.col("id")], "r", num_partitions=6)
    plain = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "id")))
    assert sorted(ranked.select("g", "id", "r").collect()) == sorted(plain.select("g", "id", "r").collect())


def test_top_k_per_group_keeps_k(spark):
    df = spark.createDataFrame([(z, float(v)) for z in (1, 2) for v in range(10)] + [(3, 5.0)], "z int, v double")
    out = numbering.top_k_per_group(df, ["z"], [F.col("v").desc()], 3).collect()
    assert sorted((r["z"], r["rank"], r["v"]) for r in out) == [
        (1, 1, 9.0), (1, 2, 8.0), (1, 3, 7.0), (2, 1, 9.0), (2, 2, 8.0), (2, 3, 7.0), (3, 1, 5.0)]


def test_high_value_threshold(spark):
    rows = [trip(total=20.0), trip(total=20.01), trip(total=30.0, passengers=None)]
    assert cleaning.high_value_trips(frame(spark, rows)).count() == 1


@pytest.mark.parametrize("band_minutes,expected", [(None, "unknown"), (-3, "negative"), (0, "0-4"), (59, "55-59"),
                                                    (60, "60+")])
def test_duration_bands(spark, band_minutes, expected):
    df = spark.createDataFrame([(band_minutes,)], "trip_duration_minutes bigint")
    assert revenue.trip_duration_histogram(df).first()["band"] == expected


def test_duration_ignores_session_time_zone(spark):
    """Across the 2019-03-10 clock change in New York, wall-clock minutes still count as written."""
    df = spark.createDataFrame([(dt.datetime(2019, 3, 10, 1, 30), dt.datetime(2019, 3, 10, 3, 30))],
                               "pickup_at timestamp_ntz, dropoff_at timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(duration_minutes()).first()[0] == 120
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_running_max_before_matches_a_plain_window(spark):
    """Brute force: the ranged scan equals max over all earlier rows."""
    from pyspark.sql import Window

    df = spark.range(0, 3000, numPartitions=5).select(
        "id", F.when(F.col("id") % 17 == 0, None).otherwise((F.col("id") * 7919) % 1000).alias("v"))
    got = numbering.running_max_before(df, "id", "v", "m", num_partitions=7)
    want = df.withColumn("m", F.max("v").over(Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted(got.select("id", "m").collect()) == sorted(want.select("id", "m").collect())


def test_weighted_positions_match_a_plain_window(spark):
    """Brute force: running weights before each row equal a per-group window sum."""
    from pyspark.sql import Window

    df = spark.range(0, 1500, numPartitions=4).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 31) % 97).cast("double").alias("v"),
        (F.col("id") % 5 + 1).alias("w"), "id")
    got = numbering.weighted_positions(df, ["g"], [F.col("v"), F.col("id")], "w", "before", num_partitions=6)
    w = Window.partitionBy("g").orderBy("v", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("w").over(w), F.lit(0)))
    assert sorted(got.select("id", "before").collect()) == sorted(want.select("id", "before").collect())


def test_dense_ids_number_every_row_of_a_shuffled_input(spark):
    before = {k: spark.conf.get(k) for k in (
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
        df = spark.range(20_000).withColumn("k", F.col("id") % 997).repartition("k")
        got = numbering.dense_ids(df, "number").agg(F.count("*"), F.min("number"), F.max("number"), F.countDistinct("number"))
        assert tuple(got.first()) == (20_000, 1, 20_000, 20_000)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_exact_median_matches_numpy(spark):
    import numpy as np

    from tidewater.operators import sketches

    groups = {"a": [3.0, 1.0, 2.0, 2.0], "b": [5.0, 9.0, 1.0], "c": [7.5]}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in sketches.exact_median(df, "g", "v").collect()}
    assert got == {g: float(np.median(vs)) for g, vs in groups.items()}


def test_duplicates_are_counted_in_more_tasks_as_the_table_grows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(trip_reports, "GROUPED_ROWS", 20)
    rows = spark.range(200).select(*[
        (F.col("id") % 100 if c.name == "pickup_zone_id" else F.lit(None)).cast(c.dataType).alias(c.name) for c in RAW_TRIPS])
    rows.write.parquet(f"{scratch_dir}/taxi_trips_raw.parquet")
    found = trip_reports.duplicate_trip_rows(spark, scratch_dir)
    assert [r["copies"] for r in found.collect()] == [2] * 100
    assert found.select(F.spark_partition_id()).distinct().count() > 4
