"""Queries without a fixed result, checked against brute force, laws or held-out accuracy."""

from __future__ import annotations


from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators import cleaning
from tidewater.plans import lakehouse, shop, trip_jobs, trip_reports
from tidewater.sources.files import read_table


def test_approx_buyers_close_to_exact(spark, small_data):
    got = {r["order_month"]: r for r in shop.approx_monthly_buyers(spark, small_data).collect()}
    orders = read_table(spark, small_data, "shop_orders").filter("order_date is not null")
    exact = orders.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("buyers")).collect()
    assert set(got) == {r["m"] for r in exact}
    for r in exact:
        assert got[r["m"]]["orders"] == r["n"]
        assert abs(got[r["m"]]["buyers"] - r["buyers"]) <= max(0.05 * r["buyers"], 2)


def test_fare_quantiles_within_one_percent_rank(spark, small_data):
    silver = cleaning.silver_rows(read_table(spark, small_data, "taxi_trips_raw"))
    for row in trip_reports.fare_quantiles_by_category(spark, small_data).collect():
        amounts = [r[0] for r in silver.filter(F.col("trip_category") == row["trip_category"])
                   .select("total_amount").collect()]
        n = len(amounts)
        assert row["trips"] == n
        assert row["p25"] <= row["p50"] <= row["p75"] <= row["p95"]
        for q, v in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"]), (0.95, row["p95"])):
            assert v in amounts
            assert sum(a < v for a in amounts) <= q * n + 0.01 * n
            assert sum(a > v for a in amounts) <= (1 - q) * n + 0.01 * n


def test_sampled_profile_estimates_the_total(spark, small_data):
    est = trip_reports.sampled_fare_profile(spark, small_data).agg(F.sum("est_trips")).first()[0]
    total = read_table(spark, small_data, "taxi_trips_raw").count()
    assert abs(est - total) <= 0.2 * total


def test_fare_model_beats_the_mean_on_held_out_trips(spark, small_data):
    scored = trip_reports.fare_estimate_model(spark, small_data)
    valid = cleaning.valid_trips(read_table(spark, small_data, "taxi_trips_raw"))
    mean = valid.agg(F.avg("total_amount")).first()[0]
    errs = scored.agg(
        F.sqrt(F.avg(F.pow("error", 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.col("total_amount") - F.lit(mean), 2))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert errs["n"] > 0
    assert errs["model"] < errs["baseline"]


def test_demand_tiers_follow_mean_trips(spark, small_data):
    rows = trip_reports.zone_demand_clusters(spark, small_data).collect()
    assert len({r["zone_id"] for r in rows}) == len(rows)
    means = {}
    for r in rows:
        means.setdefault(r["demand_tier"], []).append(r["total_trips"])
    order = [t for t in ("high_demand", "medium_demand", "low_demand") if t in means]
    avgs = [sum(means[t]) / len(means[t]) for t in order]
    assert avgs == sorted(avgs, reverse=True)


def test_bronze_copies_every_row_and_replaces(spark, small_data):
    raw = read_table(spark, small_data, "taxi_trips_raw")
    for _ in range(2):
        bronze = lakehouse.bronze_trip_ingest(spark, small_data)
        assert bronze.count() == raw.count()
    assert bronze.select(*raw.columns).exceptAll(raw).count() == 0
    assert bronze.select("_source_file", "_ingested_at").distinct().count() == 1


def test_fare_ranks_are_dense_and_ordered(spark, small_data):
    ranked = trip_jobs.fare_rank_within_category(spark, small_data)
    kept = cleaning.category_trips(read_table(spark, small_data, "taxi_trips_raw"))
    assert ranked.count() == kept.count()
    stats = ranked.groupBy("trip_category").agg(
        F.min("fare_rank").alias("lo"), F.max("fare_rank").alias("hi"),
        F.count_distinct("fare_rank").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r["lo"] == 1 and r["hi"] == r["n"] == r["d"] for r in stats)
    w = Window.partitionBy("trip_category").orderBy("fare_rank")
    bad = ranked.withColumn("prev", F.lag("total_amount").over(w)).filter(F.col("prev") < F.col("total_amount"))
    assert bad.count() == 0
