"""Session helpers: building a session and finding the shared work folder.

Jobs that store tables, checkpoints or stream progress put them under the folder the
cluster names in ``spark.checkpoint.dir``, so that every executor (and a restarted
driver) can see them. On a local master with no such setting a private temporary
folder is set instead; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidewater", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Returns a session with UTC time, adaptive execution and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The configured folder itself is returned, so tables written under it keep their
    place from one application to the next (the context's checkpoint folder adds a
    per-application suffix). Only on a local master, where nothing is set, a
    temporary folder is created and set as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared root; ``fresh`` adds a unique suffix for a new run."""
    path = "/".join([shared_root(spark), "tidewater", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is configured with."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Sets session settings for the time of a ``with`` block and then restores the former ones."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the calling code made itself, on whatever file system it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
