"""Shared helpers for streaming jobs: incremental file sources and exactly-once batch writes.

Each job stores its offsets and state in ``output/checkpoint``, next to its tables. When restarted with the same
``output``, it resumes from that checkpoint.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from coppice.sources.paths import find_paths, escape_glob
from coppice.sources.stored_table import VersionedTable
from coppice.sources.tables import table_path

# By default Spark ignores files more than a week older than the newest one. Raise the limit to never skip late files.
_MAX_FILE_AGE = "36500d"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Duplicates may arrive arbitrarily late, so ids are never evicted from state. RocksDB keeps that state on disk instead
# of the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream that reads at most ``files_per_batch`` files per micro-batch.

    Without an ``interval``, the stream processes all available files and stops. With one, such as ``"1 minute"``, it
    polls for new files at that interval until it is stopped.

    The number of state partitions is fixed permanently on the first run: ``state_partitions`` if set, otherwise the
    session's shuffle partitions. Size it for the total number of ids expected over the stream's lifetime, not for the
    current number of cores.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None


def file_stream_reader(spark: SparkSession, pace: Pace) -> DataStreamReader:
    """Return a stream reader that processes each file once.

    Files must appear atomically, through a rename or an upload, and must not change afterwards.
    """
    return _stream_session(spark, pace).readStream.options(
        maxFilesPerTrigger=pace.files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def read_feed(
    spark: SparkSession, data_dir: str, name: str, schema: str, pace: Pace
) -> DataFrame:
    """Read an input table as a stream of Parquet files."""
    return (
        file_stream_reader(spark, pace)
        .schema(schema)
        .parquet(table_path(data_dir, name))
    )


def deduplicate(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per ``key_col``, however late its duplicates arrive. Rows with the same key must be identical.

    On a stream, Spark shuffles every duplicate to the task that holds the key's state, with no map-side deduplication.
    Dropping duplicates within each Arrow batch first prevents a hot key from overloading that task. Only the key column
    is sent from the JVM to Python.
    """

    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pa.array(~keys.dictionary_encode().indices.to_pandas().duplicated())

    is_first = arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return df.where(is_first(key_col)).dropDuplicates([key_col])


def start(writer: DataStreamWriter, output: str, pace: Pace) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``output`` if there is one."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def run_query(writer: DataStreamWriter, output: str, pace: Pace) -> None:
    """Run a query until all available input is processed or, if it has a trigger interval, until it is stopped."""
    query = start(writer, output, pace)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def open_batch_table(
    spark: SparkSession, output: str, name: str, key_cols: Sequence[str] = ()
) -> VersionedTable:
    """Open the table ``output/name``, which is versioned by streaming batch id.

    Raises if the table has versions but no checkpoint: batch ids would restart from zero, so new batches would be
    mistaken for replays and skipped.
    """
    table = VersionedTable(spark, f"{output}/{name}", key_cols, sole_writer=True)
    if table.versions() and not find_paths(
        spark, escape_glob(f"{output}/checkpoint/offsets")
    ):
        raise RuntimeError(
            f"{output}/{name} has lost its checkpoint; start again with a new output folder"
        )
    return table


def add_batch(table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
    """Write a batch with its id as the table version, so that replays after a restart are idempotent."""
    if not table.add(rows, version=batch_id):
        # The rows are already stored, but Spark commits a batch's state only when the batch is computed.
        rows.write.format("noop").mode("append").save()


def upsert_aggregates(
    spark: SparkSession,
    aggregates: DataFrame,
    key_cols: Sequence[str],
    output: str,
    name: str,
    pace: Pace,
) -> DataFrame:
    """Run a streaming aggregation, upsert each batch's updated groups into ``output/name``, and return its rows."""
    table = open_batch_table(spark, output, name, key_cols)
    run_query(
        aggregates.writeStream.outputMode("update").foreachBatch(
            partial(add_batch, table)
        ),
        output,
        pace,
    )
    return (
        table.read()
        if table.versions()
        else spark.createDataFrame([], aggregates.schema)
    )


def _stream_session(spark: SparkSession, pace: Pace) -> SparkSession:
    """Create a session with the caller's config plus state store defaults, leaving the caller's session unchanged."""
    session = spark.newSession()
    settings = _STATE_STORE_DEFAULTS | spark.conf.getAll
    if pace.state_partitions:
        settings[_SHUFFLE_PARTITIONS_KEY] = str(pace.state_partitions)
    for name, value in settings.items() - session.conf.getAll.items():
        with suppress(
            AnalysisException
        ):  # raised for application-level configs, which all sessions share
            session.conf.set(name, value)
    return session
