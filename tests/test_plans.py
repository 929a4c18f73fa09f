"""Physical plans: no Python in any report, filters reach the scan, hot groups are cut early."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidewater.plans import lakehouse, shop, trip_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

REPORTS = [
    trip_reports.zone_daily_revenue, trip_reports.borough_hourly_demand, trip_reports.top_fares_per_zone,
    trip_reports.tip_share_by_payment_type, trip_reports.zone_pair_flows, trip_reports.trip_duration_histogram,
    trip_reports.trips_by_passenger_count, trip_reports.trips_by_pickup_month,
    trip_reports.fare_quantiles_by_category, trip_reports.duplicate_trip_rows, trip_reports.trips_with_zones,
    trip_reports.trips_in_zone, trip_reports.trip_speed_outliers, lakehouse.trip_rejection_summary,
    lakehouse.daily_revenue_running_total, lakehouse.trip_not_null_violations, shop.customer_order_summary_distinct,
    shop.customer_order_stats, shop.top_customers_by_spend, shop.payment_method_totals, shop.monthly_order_cohorts,
    shop.customers_without_orders, shop.orphan_payments, shop.order_status_violations, shop.payment_null_rate_gate,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", REPORTS, ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, small_data, job):
    plan = plan_of(job(spark, small_data))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_fares_cut_each_zone_before_the_shuffle(spark, small_data):
    plan = plan_of(trip_reports.top_fares_per_zone(spark, small_data))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_silver_rules_reach_the_scan(spark, small_data):
    plan = plan_of(trip_reports.zone_daily_revenue(spark, small_data))
    assert "GreaterThan(passenger_count,0)" in plan
    assert "LessThan(total_amount,1000.0)" in plan
    assert "BroadcastHashJoin" in plan


def test_zone_filter_reaches_the_scan(spark, small_data):
    plan = plan_of(trip_reports.trips_in_zone(spark, small_data))
    assert "EqualTo(pickup_zone_id,137)" in plan


def test_reports_read_only_the_columns_they_use(spark, small_data):
    plan = plan_of(trip_reports.trips_by_passenger_count(spark, small_data))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and "vendor_id" not in scan[0] and "passenger_count" in scan[0]
