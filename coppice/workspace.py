"""Shared storage, checkpointing and caching for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def resolve_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. On a cluster such a folder would differ
    from machine to machine, so the missing setting is an error.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coppice-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        output
        or f"{resolve_shared_folder(spark).rstrip('/')}/coppice-{uuid.uuid4().hex}"
    ).rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so that every later read returns identical rows."""
    sc = rows.sparkSession.sparkContext
    shared_dir = resolve_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, compressed: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed.

    An already cached DataFrame stays cached. Spark's cache encodes repeated strings but stores doubles uncompressed.
    With ``compressed``, it is serialized so that ``spark.rdd.compress``, which PySpark enables, compresses those too.
    """
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    rows.persist(
        StorageLevel.MEMORY_AND_DISK
        if compressed
        else StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield rows
    finally:
        rows.unpersist()
