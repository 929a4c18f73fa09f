"""Scans and sinks: Parquet and CSV files, catalog tables and views.

Every reader takes a path or table name from the caller; nothing here names a data
folder of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.schemas import SCHEMAS


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scans Parquet; filters and column choices reach the scan through Catalyst."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet`` with the table's fixed schema when one is known."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return read_parquet(spark, path, SCHEMAS.get(name))


def table_path(data_dir: str, name: str) -> str:
    """Path of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Loads headed CSV files into a typed table.

    With a schema nothing is inferred and a line that does not fit makes the load
    fail (``FAILFAST``), also if the column at fault is not used later. Values keep their surrounding spaces; an empty field is
    NULL; CRLF and LF line ends are both accepted.
    """
    reader = (
        spark.read.option("header", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
    )
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    loaded = reader.csv(path)
    # Spark converts only the columns that are used; this condition, true for every row, uses all.
    return loaded.where(F.length(F.concat_ws("", *[F.col(f"`{c}`").cast("string") for c in loaded.columns])) >= 0)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrites a Parquet dataset with the frame's rows."""
    df.write.mode("overwrite").parquet(path)


def write_single_file(df: DataFrame, path: str) -> None:
    """Overwrites a folder with exactly one Parquet part file.

    Meant for small results such as per-category aggregates: all rows pass through
    one writing task.
    """
    df.coalesce(1).write.mode("overwrite").parquet(path)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replaces catalog table ``name`` with the frame, stored as Parquet under ``path``.

    Every call first writes a version folder of its own. Only when that is complete does the
    table point to it, so a failed write leaves the old table as it was, and rows read from
    an earlier version stay readable. The table is external: a shared folder keeps it
    readable from every executor. Returns the table as stored.
    """
    spark = df.sparkSession
    version = f"{path}/version-{uuid.uuid4().hex[:12]}"
    df.write.parquet(version)
    stored = spark.read.parquet(version)
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, version, source="parquet")
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Names a query without storing it (a session view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Creates a catalog namespace (database) if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def preview_rows(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows, in the given order when one is named (a top-n, not a full sort)."""
    cols = list(order_by)
    return (df.orderBy(*cols) if cols else df).limit(n)


def literal_table(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """An inline relation from Python values, e.g. a small lookup."""
    return spark.createDataFrame(rows, schema)
