"""Reading corpus tables and storing intermediate results where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.session import work_dir


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table of the data folder, e.g. ``documents`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Writes ``df`` once to the shared work folder and returns the stored rows.

    Later steps then read the same rows however often they run, also after an
    executor was lost. Parquet keeps at least 100 rows of a file in memory when it is
    written or read, so rows of several megabytes need a small ``rows_per_file`` (0: any number).
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", name, fresh=True)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the frame has it in any case."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def added(schema: StructType, columns: str) -> StructType:
    """A copy of the schema with columns added, e.g. ``score double, spans array<int>``."""
    return StructType(schema.fields + StructType.fromDDL(columns).fields)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that results of long texts are sent on soon."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with columns added at its end."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])
