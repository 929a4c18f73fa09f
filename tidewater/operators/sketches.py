"""Approximate and sampled summaries built on Spark's mergeable sketches.

Quantiles use Spark's Greenwald-Khanna ``percentile_approx`` and distinct counts its
HyperLogLog++ ``approx_count_distinct``; both keep a fixed-size buffer per group and
merge partial buffers across tasks, so memory does not grow with the data. Exact
medians come from a range-partitioned weighted scan instead of a per-group buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.money import round_half_away
from tidewater.functions.trips import trip_date
from tidewater.operators.numbering import weighted_positions

# Relative rank accuracy of the quantile sketch: 1 / QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 10_000
# Target relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Outliers lie further than this many median absolute deviations from the median.
MAD_LIMIT = 5


def fare_quantiles_by_category(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and 95th percentile of total amount per trip category."""
    qs = F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.95], accuracy)
    grouped = silver.groupBy("trip_category").agg(F.count(F.lit(1)).alias("trips"), qs.alias("_q"))
    return grouped.select(
        "trip_category", "trips",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p95"),
    )


def approx_monthly_buyers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact orders and approximate distinct buyers per order month."""
    dated = orders.filter(F.col("order_date").isNotNull())
    return dated.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("user_id", rsd).alias("buyers"),
    )


def top_pickup_zones(raw: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Pickup zones holding at least ``min_share_pct`` percent of all trips, with counts.

    The counts come from a grouped count with map-side combining, which is exact and
    costs one small row per zone and task; the total row count is a scalar subquery.
    """
    counts = raw.groupBy("pickup_zone_id").agg(F.count(F.lit(1)).alias("est_trips"))
    total = raw.select(F.count(F.lit(1))).scalar()
    shares = counts.withColumn("share_pct", (F.col("est_trips") * 100.0 / total).cast("double"))
    return shares.filter(F.col("share_pct") >= min_share_pct).orderBy(F.col("est_trips").desc())


def sampled_fare_profile(raw: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimated trips and mean fare per pickup date from a Bernoulli sample of raw trips.

    ``est_trips`` scales the sampled count by 1 / fraction; ``sampled_trips`` is the
    sample's own count, from which the estimate's error can be judged.
    """
    sample = raw.sample(withReplacement=False, fraction=fraction, seed=seed)
    grouped = sample.groupBy(trip_date("pickup_at").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("sampled_trips"),
        F.avg("total_amount").alias("_mean"),
    )
    return grouped.select(
        "trip_date", "sampled_trips",
        F.round(F.col("sampled_trips") / fraction).cast("bigint").alias("est_trips"),
        round_half_away("_mean").alias("est_avg_fare"),
    ).orderBy("trip_date")


def exact_median(df: DataFrame, group_col: str, value_col: str, name: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values for an even count).

    Rows are first reduced to (group, value, copies) with map-side combining. Their
    positions come from a range-partitioned weighted scan, so no task holds all values
    of a large group.
    NULL values are ignored. The result (one row per group) is computed and cached
    before it is returned.
    """
    values = df.filter(F.col(value_col).isNotNull()).groupBy(group_col, value_col).agg(
        F.count(F.lit(1)).alias("_copies")
    ).persist()
    try:
        sizes = values.groupBy(group_col).agg(F.sum("_copies").alias("_n"))
        placed = weighted_positions(values, [group_col], [F.col(value_col).asc()], "_copies", "_before")
        with_n = placed.join(sizes, group_col)
        low_rank = F.floor((F.col("_n") + 1) / 2)
        high_rank = F.floor((F.col("_n") + 2) / 2)

        def covers(rank):
            return (F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_copies"))

        middle = with_n.filter(covers(low_rank) | covers(high_rank)).groupBy(group_col).agg(
            F.min_by(value_col, F.when(covers(low_rank), F.col("_before"))).alias("_low"),
            F.max_by(value_col, F.when(covers(high_rank), F.col("_before"))).alias("_high"),
        )
        result = middle.select(group_col, (F.col("_low") + (F.col("_high") - F.col("_low")) * 0.5).alias(name))
        result = result.persist()
        result.count()
        return result
    finally:
        values.unpersist()


def fare_outlier_flags(silver: DataFrame, limit: float = MAD_LIMIT) -> DataFrame:
    """Silver rows whose total amount lies more than ``limit`` MADs from their category median.

    Median and MAD are exact (the mean of the two middle values for an even count),
    computed with :func:`exact_median`; the per-category statistics, one row per
    category, are joined back as a broadcast.
    """
    med = exact_median(silver, "trip_category", "total_amount", "median")
    dev = silver.join(F.broadcast(med), "trip_category").withColumn(
        "_abs", F.abs(F.col("total_amount") - F.col("median"))
    )
    stats = med.join(exact_median(dev, "trip_category", "_abs", "mad"), "trip_category")
    scored = silver.join(F.broadcast(stats), "trip_category")
    flagged = scored.filter(
        (F.col("mad") > 0) & (F.abs(F.col("total_amount") - F.col("median")) > limit * F.col("mad"))
    )
    return flagged.select(
        "pickup_at", "trip_distance", "total_amount", "trip_category", "median", "mad",
        ((F.col("total_amount") - F.col("median")) / F.col("mad")).alias("deviation"),
    )
