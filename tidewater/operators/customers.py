"""Customer marts over shop orders, payments and customers.

Buyers are skewed: a single buyer may place a large share of all orders. Every
per-buyer result here is an aggregate with partial (map-side) aggregation, or a
join whose sides have been reduced to one row per key first, so a hot buyer never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.shop import clean_text, payment_status, value_segment


def orders_with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order matched to each of its payment rows; unpaid orders kept with NULL payment."""
    pay = payments.select(F.col("order_id"), F.col("amount"))
    return orders.join(pay, orders["id"] == pay["order_id"], "left")


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per user_id: number of orders and first and last order date."""
    return orders.groupBy("user_id").agg(
        F.count("id").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_order_summary(orders: DataFrame, payments: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Per buyer: order count, first and last order date, total paid and status.

    Payments are first summed per order (one row per order id), then joined to the
    orders, so the join is one-to-one on the order id. ``order_count`` counts matched
    payment rows (an unpaid order counts once) unless ``distinct_orders`` is set, in
    which case each order counts once. ``status`` is 'completed' when the total is
    above zero, else 'returned'.
    """
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_paid")
    )
    joined = orders.select("id", "user_id", "order_date").join(
        per_order, F.col("id") == F.col("order_id"), "left"
    )
    counted = F.lit(1) if distinct_orders else F.greatest(F.coalesce(F.col("_rows"), F.lit(0)), F.lit(1))
    grouped = joined.groupBy("user_id").agg(
        F.sum(counted).cast("bigint").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("_paid").cast("bigint").alias("total_amount"),
    )
    return grouped.select(
        "user_id", "order_count", "first_order_date", "last_order_date", "total_amount",
        payment_status("total_amount").alias("status"),
    )


def customer_segments(summary: DataFrame, high: int = 50, medium: int = 20) -> DataFrame:
    """The summary's buyers with a value segment from their total paid."""
    return summary.select(
        "user_id", "order_count", "total_amount", "first_order_date", "last_order_date",
        value_segment("total_amount", high, medium).alias("segment"),
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status exactly as recorded (case and spaces matter, NULL is a group)."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment id (rows repeating an id are copies of one payment)."""
    return payments.dropDuplicates(["id"])


def payment_method_totals(payments: DataFrame) -> DataFrame:
    """Per cleaned payment method: payments, orders and amount paid."""
    once = distinct_payments(payments)
    return once.groupBy(clean_text("payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("amount").cast("bigint").alias("total_amount"),
    )


def top_customers_by_spend(orders: DataFrame, payments: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The k buyers who paid most, with names and order counts, ranked 1..k.

    Payments are deduplicated by id and summed per order before meeting the orders;
    only the k winners are joined to the customer names.
    """
    per_order = distinct_payments(payments).groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    paid = orders.select("id", "user_id").join(per_order, F.col("id") == F.col("order_id"), "inner")
    totals = paid.groupBy("user_id").agg(F.sum("_paid").cast("bigint").alias("total_paid")).filter(
        F.col("total_paid").isNotNull()
    )
    # Order ids are unique, so counting them needs no distinct step (and no extra shuffle).
    order_counts = orders.groupBy("user_id").agg(F.count("id").alias("orders"))
    order = [F.col("total_paid").desc(), F.col("user_id").asc()]
    top = totals.orderBy(*order).limit(k)
    named = (
        top.join(order_counts, "user_id", "left")
        .join(customers.select(F.col("id").alias("user_id"), "first_name", "last_name"), "user_id", "left")
    )
    return named.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id", "first_name", "last_name", "total_paid", "orders",
    ).orderBy("rank")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Registered customers whose id is no order's user_id."""
    buyers = orders.select(F.col("user_id").alias("id")).distinct()
    return customers.join(buyers, "id", "left_anti")


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct payment rows whose order_id matches no order."""
    ids = orders.select(F.col("id").alias("order_id")).distinct()
    return payments.join(ids, "order_id", "left_anti").select("id", "order_id", "payment_method", "amount").distinct()


def monthly_order_cohorts(orders: DataFrame) -> DataFrame:
    """Buyers per (first-order month, months since) with cohort sizes.

    Orders are reduced to distinct (buyer, month) pairs first; each buyer's cohort is
    the smallest of their months.
    """
    months = orders.filter(F.col("order_date").isNotNull()).select(
        "user_id", F.trunc("order_date", "month").alias("month")
    ).distinct()
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(cohorts, "user_id").select(
        "user_id", "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_buyers"))
    return grid.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "active_buyers")


def customer_order_gaps(orders: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Per repeat buyer: dated orders, mean and longest gap in days between consecutive orders.

    The mean is (last - first) / (n - 1) from a plain aggregate. The longest gap
    needs consecutive pairs: orders are range-partitioned on (buyer, date, order id),
    so a buyer with many orders, even on one day, spans several tasks; gaps are taken
    inside each task, and the gap across each task boundary is added from a small
    per-task summary.
    """
    dated = orders.filter(F.col("order_date").isNotNull()).select("user_id", "order_date", "id")
    keys = ["user_id", "order_date", "id"]
    by_range = dated.repartitionByRange(num_partitions, *keys) if num_partitions else dated.repartitionByRange(*keys)
    ranged = by_range.withColumn("_pid", F.spark_partition_id())
    inner_w = Window.partitionBy("_pid", "user_id").orderBy("order_date", "id")
    inner = ranged.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(inner_w)))
    per_task = inner.groupBy("_pid", "user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.max("_gap").alias("_inner_gap"),
    )
    across_w = Window.partitionBy("user_id").orderBy("_pid")
    bounded = per_task.withColumn("_edge_gap", F.datediff("_first", F.lag("_last").over(across_w)))
    per_buyer = bounded.groupBy("user_id").agg(
        F.sum("_n").alias("dated_orders"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.greatest(F.max("_inner_gap"), F.max("_edge_gap")).alias("max_gap_days"),
    ).filter(F.col("dated_orders") >= 2)
    return per_buyer.select(
        "user_id", "dated_orders",
        (F.datediff("_last", "_first") / (F.col("dated_orders") - 1)).cast("double").alias("avg_gap_days"),
        F.col("max_gap_days").cast("int"),
    )


def late_arriving_orders(orders: DataFrame) -> DataFrame:
    """Orders dated before an order written ahead of them (by increasing order id).

    These are the rows a high-water mark on order_date skips. For each dated order,
    ``latest_earlier_date`` is the latest date among orders with a smaller id and
    ``days_late`` how far the order lies before it.
    """
    from tidewater.operators.numbering import running_max_before

    scanned = running_max_before(orders, "id", "order_date", "latest_earlier_date")
    return scanned.filter(F.col("order_date") < F.col("latest_earlier_date")).select(
        "id", "user_id", "order_date", "status", "latest_earlier_date",
        F.datediff("latest_earlier_date", "order_date").alias("days_late"),
    )
