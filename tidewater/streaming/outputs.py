"""Publishing landed events, storing them by zone, and loading files as they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.messages import encode_json
from tidewater.sources.schemas import RAW_TRIPS, TRIP_EVENT, TRIP_EVENT_FIELDS
from tidewater.streaming.landing import append_to_parquet

PUBLISHED = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

# Topic the trip events are published to, and its number of partitions.
TOPIC = "ride-events"
TOPIC_PARTITIONS = 4


def event_messages(landed: DataFrame, key: str = "zone") -> DataFrame:
    """One message per landed row: key = the zone text, value = the six fields as JSON."""
    return landed.select(F.col(key).cast("string").alias("key"), encode_json(*TRIP_EVENT_FIELDS).alias("value"))


def as_topic_rows(messages: DataFrame, topic: str = TOPIC, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Messages in the shape a topic holds them: binary key and value, topic, partition, offset, time.

    Equal keys go to the same partition, as a keyed producer sends them; offsets are
    unique and increase within each writing task.
    """
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.when(F.col("key").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def publish_events(landed: DataFrame, path: str | None = None, kafka_options: dict | None = None) -> None:
    """Writes the rows as keyed JSON messages to a Kafka topic (given its options) or, offline, a folder.

    The offline folder holds topic-shaped rows, so it can be read back as a topic.
    """
    messages = event_messages(landed)
    if kafka_options:
        writer = messages.write.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if path is None:
        raise ValueError("give a path or kafka_options")
    as_topic_rows(messages).write.mode("append").parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages written offline by :func:`publish_events`, as key and value text."""
    from tidewater.sources.schemas import TOPIC_MESSAGES

    rows = spark.read.schema(TOPIC_MESSAGES).parquet(path)
    return rows.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def _folder(value: Column) -> Column:
    return F.concat(F.lit("key-"), value.cast("string"))


def route_by_key(df: DataFrame, path: str, key: str = "zone") -> None:
    """Stores rows in one sub-folder per key value, named ``folder=key-<value>``; NULL has the default folder.

    The prefix keeps an empty text apart from NULL, which a folder name alone cannot.

    A rebalance on the key lets adaptive execution split a hot key across several
    writing tasks while keeping each task's files within few key folders.
    """
    named = df.withColumn("folder", _folder(F.col(key)))
    named.hint("rebalance", "folder").write.mode("overwrite").partitionBy("folder").parquet(path)


def read_routed(spark: SparkSession, path: str, key_value: str | None = None, key: str = "zone") -> DataFrame:
    """Reads routed events back; with ``key_value`` only that key's folder is scanned."""
    df = spark.read.schema(T.StructType([*TRIP_EVENT.fields, T.StructField("folder", T.StringType())])).parquet(path)
    if key_value is not None:
        df = df.filter((F.col("folder") == _folder(F.lit(key_value))) & (F.col(key) == key_value))
    return df.select(*TRIP_EVENT_FIELDS)


def arrived_files_stream(spark: SparkSession, watch_dir: str, schema: T.StructType = RAW_TRIPS) -> DataFrame:
    """Rows of Parquet files appearing in a folder, tagged with the file they came from."""
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(watch_dir)
    return stream.select("*", F.col("_metadata.file_path").alias("_source_file"))


def ingest_on_arrival(spark: SparkSession, watch_dir: str, out_path: str, checkpoint: str,
                      schema: T.StructType = RAW_TRIPS) -> DataFrame:
    """Loads every file that arrived since the last run exactly once, then returns all loaded rows."""
    q = append_to_parquet(arrived_files_stream(spark, watch_dir, schema), out_path, checkpoint)
    q.awaitTermination()
    out_schema = T.StructType(schema.fields + [T.StructField("_source_file", T.StringType())])
    return spark.read.schema(out_schema).parquet(out_path)
