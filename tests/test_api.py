"""Small building blocks: inline tables, views, previews, single filters and joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.trips import as_timestamp
from tidewater.operators import cleaning, customers, quality
from tidewater.sources import files
from tidewater.sources.schemas import SHOP_ORDERS, SHOP_PAYMENTS


def test_literal_table_view_and_equality_filter(spark):
    df = files.literal_table(spark, [(1,), (2,)], "id int")
    view = files.publish_view(df, "starter_ids")
    assert [r["id"] for r in cleaning.filter_equal(view, "id", 1).collect()] == [1]
    assert spark.sql("select count(*) from starter_ids").first()[0] == 2


def test_preview_rows_orders_before_limiting(spark):
    df = spark.range(100).withColumn("k", (F.lit(99) - F.col("id")))
    assert [r["k"] for r in files.preview_rows(df, 3, ["k"]).collect()] == [0, 1, 2]
    assert files.preview_rows(df).count() == 10


def test_row_count_and_not_null(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "v int")
    assert quality.row_count(df).first()["row_count"] == 3
    assert quality.check_not_null(df, "v").count() == 2


def test_single_rules(spark):
    df = spark.createDataFrame([(999.99,), (1000.0,), (None,)], "total_amount double")
    assert cleaning.drop_fare_outliers(df).count() == 1
    assert cleaning.drop_null_rows(df, "total_amount").count() == 2


def test_orders_with_payments_keeps_unpaid_orders(spark):
    orders = spark.createDataFrame([(1, 5, dt.date(2018, 1, 1), "placed"), (2, 6, None, None)], SHOP_ORDERS)
    pays = spark.createDataFrame([(10, 1, "coupon", 3), (11, 1, "coupon", 4), (12, 9, "coupon", 1)], SHOP_PAYMENTS)
    rows = customers.orders_with_payments(orders, pays).collect()
    assert sorted((r["id"], r["amount"]) for r in rows) == [(1, 3), (1, 4), (2, None)]


def test_as_timestamp(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 2), "2019-04-01T10:00:00")], "d date, s string")
    row = df.select(as_timestamp("d").alias("a"), as_timestamp("s").alias("b")).first()
    assert (row["a"], row["b"]) == (dt.datetime(2018, 1, 2), dt.datetime(2019, 4, 1, 10))
