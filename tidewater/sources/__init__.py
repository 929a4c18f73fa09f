"""Reading and writing tables: Parquet, CSV, bronze ingest and catalog tables."""

from tidewater.sources.bronze import ingest_raw, ingest_stamp, with_lineage
from tidewater.sources.files import (
    create_namespace,
    literal_table,
    load_csv,
    preview_rows,
    publish_table,
    publish_view,
    read_parquet,
    read_table,
    table_path,
    write_parquet,
    write_single_file,
)

__all__ = [
    "create_namespace",
    "ingest_raw",
    "ingest_stamp",
    "literal_table",
    "load_csv",
    "preview_rows",
    "publish_table",
    "publish_view",
    "read_parquet",
    "read_table",
    "table_path",
    "with_lineage",
    "write_parquet",
    "write_single_file",
]
