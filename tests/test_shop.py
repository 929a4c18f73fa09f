"""Customer marts, checks, gates and incremental runs on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.functions.shop import value_segment
from tidewater.operators import customers, incremental, quality
from tidewater.sources.files import load_csv
from tidewater.sources.schemas import SHOP_ORDERS, SHOP_PAYMENTS

D = dt.date


def orders(spark, rows):
    return spark.createDataFrame(rows, SHOP_ORDERS)


def payments(spark, rows):
    return spark.createDataFrame(rows, SHOP_PAYMENTS)


def test_split_payment_and_unpaid_order(spark):
    o = orders(spark, [(1, 10, D(2018, 1, 1), "completed"), (2, 20, D(2018, 1, 2), "placed")])
    p = payments(spark, [(1, 1, "coupon", 10), (2, 1, "coupon", 10), (3, 1, "gift_card", 5)])
    got = {r["user_id"]: r for r in customers.customer_order_summary(o, p).collect()}
    assert (got[10]["order_count"], got[10]["total_amount"], got[10]["status"]) == (3, 25, "completed")
    assert (got[20]["order_count"], got[20]["total_amount"], got[20]["status"]) == (1, None, "returned")
    once = {r["user_id"]: r for r in customers.customer_order_summary(o, p, distinct_orders=True).collect()}
    assert once[10]["order_count"] == 1


def test_segments(spark):
    df = spark.createDataFrame([(None,), (19,), (20,), (49,), (50,)], "t bigint")
    assert [r[0] for r in df.select(value_segment("t")).collect()] == [
        "low_value", "low_value", "medium_value", "medium_value", "high_value"]


def test_unique_and_accepted_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "v int")
    assert [tuple(r) for r in quality.check_unique(df, "v").collect()] == [(1, 2)]
    cats = spark.createDataFrame([("short",), ("x",), ("x",), (None,)], "c string")
    assert [tuple(r) for r in quality.check_accepted_values(cats, "c", ["short", "medium", "long"]).collect()] == [
        ("x", 2)]


def test_quality_report_counts_planted_faults(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "x"), (2, "x"), (None, "y"), (3, None)], "id int, kind string")
    checks = quality.TableChecks("planted", unique=["id"], not_null=["id", "kind"], accepted_values={"kind": ["a", "b"]})
    found = {(r["check_name"], r["column_name"]): (r["failures"], r["status"])
             for r in quality.quality_report([(rows, checks)]).collect()}
    assert found == {("unique", "id"): (2, "fail"), ("not_null", "id"): (1, "fail"), ("not_null", "kind"): (1, "fail"),
                     ("accepted_values", "kind"): (2, "fail")}


def test_null_rate_gate_is_inverted_by_default(spark):
    def route(n_null, n, how="at_least"):
        rows = [(i, 1, "coupon", None if i < n_null else 5) for i in range(n)]
        return quality.null_rate_gate(payments(spark, rows) if rows else payments(spark, []), "amount", 35,
                                      how).first()["route"]

    assert route(1, 3) == "handle_failure"
    assert route(7, 20) == "process_data"
    assert route(0, 0) == "handle_failure"
    assert route(1, 3, "below") == "process_data"


def test_gated_clean_returns_nothing_on_failure_route(spark):
    p = payments(spark, [(1, 1, "coupon", None), (2, 1, "coupon", 5), (3, 1, "coupon", 6)])
    verdict, cleaned = quality.gated_clean(p)
    assert verdict.first()["route"] == "handle_failure"
    assert cleaned.count() == 0
    _, kept = quality.gated_clean(p, process_when="below")
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]


def test_row_count_gate_edges(spark):
    assert quality.row_count_gate(spark.range(9999), 10_000).first()["passed"] is False
    assert quality.row_count_gate(spark.range(10_000), 10_000).first()["passed"] is True


def test_freshness_edges(spark):
    as_of = dt.datetime(2024, 1, 3, 0, 0, 0, tzinfo=dt.timezone.utc)
    ages = [dt.timedelta(hours=24), dt.timedelta(hours=24, seconds=1), dt.timedelta(hours=48),
            dt.timedelta(hours=48, seconds=1)]
    got = []
    for age in ages:
        df = spark.createDataFrame([(as_of - age,)], "loaded_at timestamp")
        got.append(quality.source_freshness(df, "s", as_of).first()["status"])
    assert got == ["pass", "warn", "warn", "error"]
    empty = spark.createDataFrame([], "loaded_at timestamp")
    assert quality.source_freshness(empty, "s", as_of).first()["status"] == "error"


def test_incremental_replace_and_accumulate(spark, scratch_dir):
    run1 = orders(spark, [(1, 1, D(2024, 1, 1), "placed"), (2, 1, D(2024, 1, 5), "placed")])
    run2 = orders(spark, [(1, 1, D(2024, 1, 1), "placed"), (2, 1, D(2024, 1, 5), "placed"),
                          (3, 1, D(2024, 1, 9), "placed"), (4, 2, D(2024, 1, 5), "placed")])
    for merge, expected in (("replace", (1, D(2024, 1, 9), D(2024, 1, 9))),
                            ("accumulate", (3, D(2024, 1, 1), D(2024, 1, 9)))):
        target = incremental.VersionedTable(spark, f"{scratch_dir}/{merge}")
        incremental.incremental_order_stats(run1, target, merge)
        out = {r["user_id"]: r for r in incremental.incremental_order_stats(run2, target, merge).collect()}
        assert tuple(out[1])[1:] == expected
        assert 2 not in out
        again = incremental.incremental_order_stats(run2, target, merge).collect()
        assert sorted(map(tuple, again)) == sorted(map(tuple, out.values()))


def test_high_water_without_and_with_empty_target(spark):
    src = orders(spark, [(1, 1, D(2024, 1, 1), "placed")])
    assert incremental.rows_after_high_water(src, None).count() == 1
    empty = spark.createDataFrame([], "last_order_date date")
    assert incremental.rows_after_high_water(src, empty).count() == 0


def test_csv_load_keeps_spaces_and_drops_carriage_returns(spark, scratch_dir):
    path = f"{scratch_dir}/orders.csv"
    # A made-up export with CRLF line ends, a padded status and an empty date.
    with open(path, "w", newline="") as f:
        f.write("id,user_id,order_date,status\r\n1,7,2018-01-01,completed\r\n2,8,,placed \r\n")
    rows = load_csv(spark, path, SHOP_ORDERS).orderBy("id").collect()
    assert [r["status"] for r in rows] == ["completed", "placed "]
    assert rows[1]["order_date"] is None


def test_csv_load_fails_on_malformed_line(spark, scratch_dir):
    import pytest

    path = f"{scratch_dir}/bad.csv"
    # A deliberately malformed, made-up line: a user id that is not a number.
    with open(path, "w") as f:
        f.write("id,user_id,order_date,status\n1,seven,2018-01-01,completed\n")
    with pytest.raises(Exception):
        load_csv(spark, path, SHOP_ORDERS).collect()


def test_order_gaps_match_brute_force(spark):
    rows = [(i, 1, D(2024, 1, 1) + dt.timedelta(days=d), "placed") for i, d in enumerate([0, 3, 3, 10, 11, 40])]
    rows += [(100, 2, D(2024, 2, 1), "placed"), (101, 3, None, "placed"), (102, 3, D(2024, 1, 1), "placed")]
    got = {r["user_id"]: r for r in customers.customer_order_gaps(orders(spark, rows), num_partitions=3).collect()}
    assert set(got) == {1}
    assert (got[1]["dated_orders"], got[1]["avg_gap_days"], got[1]["max_gap_days"]) == (6, 8.0, 29)


def test_cohorts(spark):
    rows = [(1, 1, D(2018, 1, 5), "x"), (2, 1, D(2018, 3, 1), "x"), (3, 2, D(2018, 1, 9), "x"),
            (4, 2, D(2018, 1, 20), "x")]
    got = sorted(tuple(r) for r in customers.monthly_order_cohorts(orders(spark, rows)).collect())
    assert got == [(D(2018, 1, 1), 0, 2, 2), (D(2018, 1, 1), 2, 2, 1)]


def test_malformed_csv_line_fails_also_in_an_unused_column(spark, scratch_dir):
    # A deliberately malformed id.
    with open(f"{scratch_dir}/people.csv", "w", encoding="utf-8") as out:
        out.write("id,name\n1,Ann\nxx,Bo\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_csv(spark, f"{scratch_dir}/people.csv", "id int, name string").select("name").collect()
