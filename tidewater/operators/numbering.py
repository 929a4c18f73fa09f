"""Row numbers and ranks that never put a whole group into one task.

``row_number()`` over an empty or low-cardinality window partition runs in a single
task. These helpers number rows from per-partition counts instead:

* :func:`dense_ids` numbers rows 1..N in the partitions they already are in.
* :func:`rank_within` gives ``row_number() over (partition by g order by o)`` after a
  range-partitioned sort, so one group may span many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_root, shuffle_partitions

# monotonically_increasing_id puts the partition index above this many low bits.
_ROW_BITS = 33


def _tag_positions(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "_pid": F.spark_partition_id(),
        "_mono": F.monotonically_increasing_id(),
    })


def _local_index() -> Column:
    """Zero-based position of the row inside its partition."""
    return F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)


def _range_sorted(df: DataFrame, keys: list, num_partitions: int | None) -> DataFrame:
    """Range-partitions and sorts rows on ``keys``.

    Without an explicit count the session's shuffle width is used and adaptive
    execution may merge small ranges; positions are taken after that, from the
    partitions as they are read.
    """
    if num_partitions:
        return df.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def dense_ids(df: DataFrame, name: str = "id") -> DataFrame:
    """Adds ``name`` = 1..N, unique and without gaps, in no particular order.

    The rows are checkpointed with their partition and position, so that counting and
    numbering see the same partitions whatever the input is: a shuffled input may be
    cut differently each time it is evaluated. The running total of earlier partitions'
    counts (one row per partition) is then added to each row's position.
    """
    shared_root(df.sparkSession)
    tagged = _tag_positions(df).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(offsets, "_pid")
    return numbered.withColumn(name, (F.col("_off") + _local_index() + 1).cast("bigint")).drop(
        "_pid", "_mono", "_off"
    )


def numbered_in_order(df: DataFrame, order_cols: Sequence[str], name: str = "position") -> DataFrame:
    """Adds ``name`` = 1..N in ascending order of the columns, NULLs first; ties in any order.

    Rows are range-partitioned and sorted, so no task orders the whole table.
    """
    return dense_ids(_range_sorted(df, [F.col(c).asc_nulls_first() for c in order_cols], None), name)


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` = row_number() within each group in the given order, as an int.

    Rows are range-partitioned and sorted on (group, order), so a large group is
    spread over many tasks. The sorted rows are checkpointed to the shared folder so
    that the counting pass and the numbering pass see identical partitions, also
    after an executor is lost. A row's rank is the number of rows of its group in
    earlier partitions plus its position inside its partition.
    """
    shared_root(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_cols)
    ranged = _range_sorted(df, keys, num_partitions)
    stored = _tag_positions(ranged).checkpoint(eager=True)
    stats = stored.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        "_pid", *[F.col(c).alias(f"_g_{c}") for c in group_cols], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    cond = F.col("_pid_s") == F.col("_pid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    joined = stored.join(stats.withColumnRenamed("_pid", "_pid_s"), cond)
    rank = (F.col("_before") + (F.col("_mono") - F.col("_first")) + 1).cast("int")
    return joined.withColumn(name, rank).drop(
        "_pid", "_pid_s", "_mono", "_first", "_before", *[f"_g_{c}" for c in group_cols]
    )


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k.

    Spark plans ``row_number() <= k`` with a partial ``WindowGroupLimit`` before the
    shuffle, so each task forwards at most ``k`` rows per group and a hot group costs
    no more than a cold one.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def range_bucket(df: DataFrame, order_col: str, buckets: int) -> Column:
    """Bucket number 0..buckets-1 of each row by ranges of ``order_col`` (equal values share one).

    The ``buckets - 1`` boundaries are approximate quantiles of the column, taken once
    (a handful of values, as a range partitioner samples them); unlike a partition id,
    the bucket is part of the data, so every reader and every retried task sees the same
    bucket for a row.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.select(F.percentile_approx(order_col, probs, 10_000)).first()[0] or []
    edges = F.array(*[F.lit(b) for b in sorted(set(bounds))]) if bounds else F.array().cast(
        f"array<{df.schema[order_col].dataType.simpleString()}>")
    return F.size(F.filter(edges, lambda b: b <= F.col(order_col)))


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = the largest ``value_col`` among rows strictly earlier in ``order_col`` order.

    Equivalent to ``max(value) over (order by o rows between unbounded preceding and
    1 preceding)`` but without a single-task window: rows are split into ranges of the
    order column, each range takes the running maximum of its own rows, and the
    maximum of all earlier ranges comes from a table with one row per range. The order
    column should be unique; NULL values are ignored and the first row gets NULL.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    bucketed = df.withColumn("_bucket", range_bucket(df, order_col, n))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = bucketed.withColumn("_inner", F.max(value_col).over(within))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    joined = scanned.join(F.broadcast(carried), "_bucket")
    return joined.withColumn(name, F.greatest("_inner", "_carry")).drop("_bucket", "_inner", "_carry")


def weighted_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], weight_col: str,
                       name: str = "before", num_partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = the sum of ``weight_col`` over rows of the same group strictly earlier in the order.

    Like :func:`rank_within`, rows are range-partitioned and sorted, and checkpointed so
    that every pass sees the same partitions; running sums are taken inside each task
    and the totals of earlier tasks come from a table with one row per task and group.
    """
    shared_root(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_cols)
    ranged = _range_sorted(df, keys, num_partitions)
    stored = _tag_positions(ranged).checkpoint(eager=True)
    inside = Window.partitionBy("_pid", *group_cols).orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    scanned = stored.withColumn("_inside", F.coalesce(F.sum(weight_col).over(inside), F.lit(0)))
    totals = stored.groupBy("_pid", *group_cols).agg(F.sum(weight_col).alias("_task_total"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_pid", *group_cols, F.coalesce(F.sum("_task_total").over(earlier), F.lit(0)).alias("_carry"))
    joined = scanned.join(carried, ["_pid", *group_cols])
    return joined.withColumn(name, F.col("_carry") + F.col("_inside")).drop("_pid", "_mono", "_inside", "_carry")
