"""Customer marts and shop checks over a data folder holding the three shop exports.

Each job takes ``(spark, data_dir)`` and reads ``shop_orders``, ``shop_payments``
and ``shop_customers`` from it. :func:`customer_marts` is the whole mart run over
CSV exports.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.shop import ORDER_STATUSES, SEGMENTS
from tidewater.operators import customers, quality, sketches
from tidewater.operators.incremental import MERGE_REPLACE, VersionedTable, incremental_order_stats, snapshot_history
from tidewater.session import work_dir
from tidewater.sources.files import load_csv, publish_table, read_table
from tidewater.sources.schemas import SHOP_CUSTOMERS, SHOP_ORDERS, SHOP_PAYMENTS

log = logging.getLogger(__name__)

# Checks declared on the two stored marts.
MART_CHECKS = [
    quality.TableChecks("orders_summary", unique=["user_id"], not_null=["user_id", "order_count", "status"],
                        accepted_values={"status": ORDER_STATUSES}),
    quality.TableChecks("customer_segments", unique=["user_id"], not_null=["user_id", "segment"],
                        accepted_values={"segment": SEGMENTS}),
]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_payments")


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_customers")


def _mart_path(spark: SparkSession, name: str) -> str:
    return work_dir(spark, "marts", name)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ``orders_summary`` (per-buyer counts, dates, total paid, status) and returns it."""
    summary = customers.customer_order_summary(_orders(spark, data_dir), _payments(spark, data_dir))
    return publish_table(summary, "orders_summary", _mart_path(spark, "orders_summary"))


def customer_order_summary_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order summary counting each order once."""
    return customers.customer_order_summary(_orders(spark, data_dir), _payments(spark, data_dir),
                                            distinct_orders=True)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ``customer_segments`` (buyers by value segment) and returns it."""
    summary = customers.customer_order_summary(_orders(spark, data_dir), _payments(spark, data_dir))
    return publish_table(customers.customer_segments(summary), "customer_segments",
                         _mart_path(spark, "customer_segments"))


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: orders and first and last order date."""
    return customers.customer_order_stats(_orders(spark, data_dir))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per status exactly as recorded."""
    return customers.order_status_counts(_orders(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred buyers who paid most."""
    return customers.top_customers_by_spend(_orders(spark, data_dir), _payments(spark, data_dir),
                                            _customers(spark, data_dir), 100)


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered customers who never ordered."""
    return customers.customers_without_orders(_customers(spark, data_dir), _orders(spark, data_dir))


def payment_method_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, orders and amount per cleaned payment method."""
    return customers.payment_method_totals(_payments(spark, data_dir))


def monthly_order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer retention by first-order month."""
    return customers.monthly_order_cohorts(_orders(spark, data_dir))


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest gap between consecutive orders of repeat buyers."""
    return customers.customer_order_gaps(_orders(spark, data_dir))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and approximate distinct buyers per month."""
    return sketches.approx_monthly_buyers(_orders(spark, data_dir))


def payment_null_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL share of payment amounts and the route the gate picks."""
    return quality.null_rate_gate(_payments(spark, data_dir), "amount", 35)


def gated_payment_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate, then clean: on the process route the non-NULL payments are written and returned.

    The one-row verdict is computed first. On the failure route the failure is
    reported, nothing is written and no rows are returned.
    """
    payments = _payments(spark, data_dir)
    verdict, cleaned = quality.gated_clean(payments, "amount", 35)
    decided = verdict.first()
    if decided["route"] != quality.ROUTE_PROCESS:
        log.warning("payment gate took the failure route at %s%% NULL amounts; nothing written",
                    decided["null_pct"])
        return spark.createDataFrame([], payments.schema)
    path = _mart_path(spark, "payments_clean")
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.schema(payments.schema).parquet(path)


def payment_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids occurring on more than one row."""
    return quality.check_unique(_payments(spark, data_dir), "id")


def order_status_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses outside the five accepted values."""
    return quality.check_accepted_values(_orders(spark, data_dir), "status", ORDER_STATUSES)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payments whose order does not exist."""
    return customers.orphan_payments(_payments(spark, data_dir), _orders(spark, data_dir))


def late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders dated before an earlier-written order: what a date high-water mark skips."""
    return customers.late_arriving_orders(_orders(spark, data_dir))


def stale_order_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past periods in which the orders feed would have failed its 24-hour or 48-hour freshness rule."""
    return quality.stale_periods(_orders(spark, data_dir).select(F.col("order_date").alias("loaded_on")))


def update_order_history(export: DataFrame, exported_on: dt.date, history: VersionedTable) -> DataFrame:
    """Compares an orders export with the stored history and stores the versions that follow."""
    return history.write(snapshot_history(history.read(), export, exported_on))


def reload_orders(spark: SparkSession, exports: list[tuple[str, dt.date]], orders: VersionedTable) -> DataFrame:
    """Loads CSV exports one after the other as full reloads; one row per load with the state after it.

    A load replaces the published version only when it is complete; then versions replaced
    more than a week before are removed. A failed load changes nothing.
    """
    states, loads = [], {}
    for load, (path, day) in enumerate(exports, 1):
        try:
            orders.write(load_orders_csv(spark, path), day)
        except (PySparkException, Py4JJavaError) as error:
            log.error("load %d of %s failed, the last good version stays: %s", load, path, str(error).split("\n")[0])
            outcome = "failed"
        else:
            outcome, loads[orders.stored_versions()[-1]] = "published", load
            orders.drop_expired(day)
        visible = orders.read()
        count, last = visible.agg(F.count("*"), F.max("order_date")).first() if visible is not None else (None, None)
        stored = [loads[number] for number in orders.stored_versions()]
        states.append((load, day, outcome, stored[-1] if stored else None, count, last, stored))
    return spark.createDataFrame(states, "load int, loaded_on date, outcome string, visible_load int, order_count long, "
                                         "last_order_date date, stored_loads array<int>")


@dataclass
class MartPaths:
    """Where the mart run stores its tables."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def customer_marts(spark: SparkSession, customers_csv: str, orders_csv: str, payments_csv: str,
                   paths: MartPaths) -> DataFrame:
    """The whole mart run over CSV exports.

    Loads the three exports with fixed schemas (a malformed line fails the load),
    stores ``orders_summary`` and ``customer_segments``, updates the incremental
    buyer stats, and returns the nine declared checks as one row each.
    """
    cust = load_csv(spark, customers_csv, SHOP_CUSTOMERS)
    orders = load_csv(spark, orders_csv, SHOP_ORDERS)
    payments = load_csv(spark, payments_csv, SHOP_PAYMENTS)
    log.info("loaded %d customers from %s", cust.count(), customers_csv)
    summary = publish_table(customers.customer_order_summary(orders, payments), "orders_summary",
                            paths.table("orders_summary"))
    segments = publish_table(customers.customer_segments(spark.table("orders_summary")), "customer_segments",
                             paths.table("customer_segments"))
    incremental_order_stats(orders, VersionedTable(spark, paths.table("orders_incremental")), MERGE_REPLACE)
    frames = {"orders_summary": summary, "customer_segments": segments}
    return quality.quality_report([(frames[c.table_name], c) for c in MART_CHECKS])


def load_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Loads a headed orders CSV export with the fixed orders schema."""
    return load_csv(spark, path, SHOP_ORDERS)



# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT o.user_id, count(*) AS order_count, min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date, CAST(sum(p.amount) AS BIGINT) AS total_amount,
       CASE WHEN sum(p.amount) > 0 THEN 'completed' ELSE 'returned' END AS status
FROM shop_orders o LEFT JOIN shop_payments p ON p.order_id = o.id
GROUP BY o.user_id
"""

CUSTOMER_ORDER_SUMMARY_DISTINCT_SQL = """
SELECT o.user_id, count(DISTINCT o.id) AS order_count, min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date, CAST(sum(p.amount) AS BIGINT) AS total_amount,
       CASE WHEN sum(p.amount) > 0 THEN 'completed' ELSE 'returned' END AS status
FROM shop_orders o LEFT JOIN shop_payments p ON p.order_id = o.id
GROUP BY o.user_id
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT user_id, order_count, total_amount, first_order_date, last_order_date,
       CASE WHEN total_amount >= 50 THEN 'high_value' WHEN total_amount >= 20 THEN 'medium_value'
            ELSE 'low_value' END AS segment
FROM ({CUSTOMER_ORDER_SUMMARY_SQL})
"""

CUSTOMER_ORDER_STATS_SQL = """
SELECT user_id, count(id) AS order_count, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM shop_orders GROUP BY user_id
"""

ORDER_STATUS_COUNTS_SQL = "SELECT status, count(*) AS order_count FROM shop_orders GROUP BY status"

TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH pay AS (SELECT DISTINCT ON (id) id, order_id, amount FROM shop_payments),
totals AS (SELECT o.user_id, CAST(sum(pay.amount) AS BIGINT) AS total_paid
           FROM shop_orders o JOIN pay ON pay.order_id = o.id GROUP BY o.user_id HAVING sum(pay.amount) IS NOT NULL),
counts AS (SELECT user_id, count(DISTINCT id) AS orders FROM shop_orders GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY t.total_paid DESC, t.user_id) AS INTEGER) AS rank, t.user_id,
       c.first_name, c.last_name, t.total_paid, n.orders
FROM totals t JOIN counts n USING (user_id) LEFT JOIN shop_customers c ON c.id = t.user_id
ORDER BY rank LIMIT 100
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT id, first_name, last_name FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = c.id)
"""

PAYMENT_METHOD_TOTALS_SQL = """
WITH pay AS (SELECT DISTINCT ON (id) * FROM shop_payments)
SELECT lower(trim(payment_method)) AS payment_method, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(amount) AS BIGINT) AS total_amount
FROM pay GROUP BY 1
"""

MONTHLY_ORDER_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', order_date) AS month FROM shop_orders
           WHERE order_date IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_buyers
FROM m JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""

CUSTOMER_ORDER_GAPS_SQL = """
WITH d AS (SELECT user_id, order_date,
                  order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS gap
           FROM shop_orders WHERE order_date IS NOT NULL)
SELECT user_id, count(*) AS dated_orders,
       CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM d GROUP BY user_id HAVING count(*) >= 2
"""

PAYMENT_NULL_RATE_GATE_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE amount IS NULL) AS null_rows,
       count(*) FILTER (WHERE amount IS NULL) * 100.0 / nullif(count(*), 0) AS null_pct,
       CASE WHEN coalesce(count(*) FILTER (WHERE amount IS NULL) * 100.0 / nullif(count(*), 0) >= 35, false)
            THEN 'process_data' ELSE 'handle_failure' END AS route
FROM shop_payments
"""

GATED_PAYMENT_CLEAN_SQL = f"""
SELECT * FROM shop_payments
WHERE amount IS NOT NULL AND (SELECT route FROM ({PAYMENT_NULL_RATE_GATE_SQL})) = 'process_data'
"""

PAYMENT_ID_DUPLICATES_SQL = """
SELECT id, count(*) AS occurrences FROM shop_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

ORDER_STATUS_VIOLATIONS_SQL = """
SELECT status, count(*) AS occurrences FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('completed', 'shipped', 'returned', 'return_pending', 'placed')
GROUP BY status
"""

ORPHAN_PAYMENTS_SQL = """
SELECT DISTINCT * FROM shop_payments p WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = p.order_id)
"""

LATE_ARRIVING_ORDERS_SQL = """
SELECT id, user_id, order_date, status, latest_earlier_date,
       CAST(latest_earlier_date - order_date AS INTEGER) AS days_late
FROM (SELECT *, max(order_date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS latest_earlier_date FROM shop_orders)
WHERE order_date < latest_earlier_date
"""

STALE_ORDER_PERIODS_SQL = """
WITH d AS (SELECT DISTINCT order_date FROM shop_orders WHERE order_date IS NOT NULL),
n AS (SELECT order_date, lead(order_date) OVER (ORDER BY order_date) AS next_date FROM d)
SELECT CAST(order_date AS TIMESTAMPTZ) AS last_loaded_at, CAST(next_date AS TIMESTAMPTZ) AS next_loaded_at,
       CAST(next_date - order_date AS BIGINT) * 24 AS age_hours,
       CAST(order_date AS TIMESTAMPTZ) + INTERVAL 24 HOUR AS warn_from,
       CASE WHEN next_date - order_date > 2 THEN CAST(order_date AS TIMESTAMPTZ) + INTERVAL 48 HOUR END AS error_from,
       CASE WHEN next_date - order_date > 2 THEN 'error' ELSE 'warn' END AS status
FROM n WHERE next_date - order_date > 1
"""
