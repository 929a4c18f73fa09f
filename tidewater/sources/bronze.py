"""Bronze ingest: a full-refresh copy of a raw file with lineage columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.files import create_namespace, publish_table, read_parquet
from tidewater.sources.schemas import RAW_TRIPS


def ingest_stamp(at: dt.datetime | None = None) -> Column:
    """The load time stored on every bronze row: ``at`` if given, else the query's current time."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def with_lineage(df: DataFrame, source_path: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Adds ``_source_file`` (the path as given) and ``_ingested_at`` to every row."""
    return df.withColumns({
        "_source_file": F.lit(source_path),
        "_ingested_at": ingest_stamp(ingested_at),
    })


def ingest_raw(
    spark: SparkSession,
    source_path: str,
    table: str,
    table_path: str,
    ingested_at: dt.datetime | None = None,
    namespace_location: str | None = None,
) -> DataFrame:
    """Loads every row of a raw trip file into a bronze table, replacing earlier loads.

    Nothing is filtered, cast or deduplicated. ``table`` may be qualified
    (``bronze.taxi_trips_raw``); its namespace is created when absent. Returns the
    stored table.
    """
    if "." in table:
        create_namespace(spark, table.split(".", 1)[0], namespace_location)
    raw = read_parquet(spark, source_path, RAW_TRIPS)
    return publish_table(with_lineage(raw, source_path, ingested_at), table, table_path)
