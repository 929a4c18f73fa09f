"""A quality gate for arriving trip files: each enters bronze whole or is held back whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.cleaning import silver_rules
from tidewater.session import settings
from tidewater.sources.schemas import RAW_TRIPS
from tidewater.streaming.outputs import arrived_files_stream

#: An expectation is met if at most this percentage of a file's rows breaks its rule.
MOST_FAILING_PCT = 5

#: Large and small files often arrive together. Large ones are read by a task each or by several,
#: small ones share a task.
READING = {"spark.sql.files.maxPartitionBytes": str(8 << 20), "spark.sql.files.openCostInBytes": str(256 << 10)}

VERDICTS = "_source_file string, pickup_date date, row_count bigint, failed_expectations array<string>, accepted boolean"
FILE_ROWS = T.StructType([*RAW_TRIPS.fields, T.StructField("_source_file", T.StringType())])
BRONZE_ROWS = T.StructType([*FILE_ROWS.fields, T.StructField("_ingested_at", T.TimestampType())])


def file_verdicts(rows: DataFrame, most_failing_pct: int = MOST_FAILING_PCT) -> DataFrame:
    """One row per file: its earliest pickup date, rows, expectations not met and whether it is accepted.

    The expectations are the silver rules; a NULL in a tested column breaks the rule.
    """
    rules = silver_rules()
    counts = rows.groupBy("_source_file").agg(
        F.min(F.col("pickup_at").cast("date")).alias("pickup_date"), F.count("*").alias("row_count"),
        *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules])
    failed = F.array_compact(F.array(*[
        F.when(F.col(name) * 100 > F.col("row_count") * most_failing_pct, F.lit(name)) for name, _ in rules]))
    return counts.select("_source_file", "pickup_date", "row_count", failed.alias("failed_expectations"), (F.size(failed) == 0).alias("accepted"))


def ingest_through_gate(spark: SparkSession, watch_dir: str, root: str) -> DataFrame:
    """Judges and stores every file that arrived since the last run, then returns all verdicts.

    Each file is judged once and alone. Every batch of files has folders of its own, which
    are written anew if the batch is repeated after a failure.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        session, folder = batch.sparkSession, f"batch_id={batch_id}"
        file_verdicts(batch).write.mode("overwrite").parquet(f"{root}/verdicts/{folder}")
        verdicts = session.read.schema(VERDICTS).parquet(f"{root}/verdicts/{folder}")
        judged = batch.join(verdicts.select("_source_file", "accepted"), "_source_file")
        bronze = judged.where("accepted").withColumn("_ingested_at", F.current_timestamp())
        bronze.select(*BRONZE_ROWS.names).write.mode("overwrite").parquet(f"{root}/bronze/{folder}")
        judged.where("not accepted").select(*FILE_ROWS.names).write.mode("overwrite").parquet(f"{root}/held_back/{folder}")

    stream = arrived_files_stream(spark, watch_dir).writeStream.foreachBatch(store)
    with settings(spark, READING):
        stream.option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(VERDICTS).parquet(f"{root}/verdicts")


def accepted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all accepted files, with their file and load time."""
    return spark.read.schema(BRONZE_ROWS).parquet(f"{root}/bronze")


def held_back_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all files that were held back, unchanged, with their file."""
    return spark.read.schema(FILE_ROWS).parquet(f"{root}/held_back")
