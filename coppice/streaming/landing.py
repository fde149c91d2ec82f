"""Incremental ingestion of capture files from a landing folder into a versioned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_extract,
    replace,
    url_decode,
)

from coppice.datasets import CONNECTION_CSV, CONNECTIONS
from coppice.operators.cleaning import CATEGORY_FILL_VALUE, clean
from coppice.operators.shaping import report_table
from coppice.sources.csv_files import read_csv
from coppice.sources.paths import escape_glob
from coppice.streaming.runner import (
    Pace,
    open_batch_table,
    run_query,
    file_stream_reader,
)
from coppice.workspace import resolve_output_folder

# Matches the first number in a file name, such as 17 in capture-17.csv.
FILE_ID_PATTERN = r"(\d+)[^/]*$"

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_SUMMARY_SCHEMA = "file_id long, label string, n_rows long, n_unknown_service long, max_src_bytes double"


def load_connection_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = Pace(),
    file_id_pattern: str = FILE_ID_PATTERN,
) -> DataFrame:
    """Load each capture file in a landing folder exactly once, and summarize all loaded rows by file and label.

    Cleaned rows are written to ``output/connections``, and each file's load status to ``output/files``. The file id is
    the first group of ``file_id_pattern`` in the path; a file without one is loaded with a null id and flagged as
    ``lacks_id``. The stream records a batch's file list before reading any file, and each batch's rows are committed
    atomically, so an interruption never causes a partial or duplicate load.
    """
    output = resolve_output_folder(spark, output)
    connections = open_batch_table(spark, output, "connections")
    statuses = open_batch_table(spark, output, "files")
    # Spark returns paths as URIs, where an encoded space (%20) would match as the id 20. Escape plus signs first so
    # that they are not decoded as spaces.
    decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))
    file_id = regexp_extract(decoded_path, file_id_pattern, 1).try_cast("long")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [
            escape_glob(file.path) for file in batch_df.collect()
        ]  # at most pace.files_per_batch
        if paths:
            captures = read_csv(
                spark, paths, CONNECTION_CSV, per_file={"file_id": file_id}
            )
            connections.add(
                clean(captures.rows, CONNECTIONS, keep=["file_id"]), batch_id
            )
            statuses.add(
                captures.files.withColumn("lacks_id", isnull("file_id")), batch_id
            )

    # Only the paths of new files are streamed; their content is not read here.
    file_stream = file_stream_reader(spark, pace).load(
        folder, "binaryFile", _LISTING_SCHEMA
    )
    run_query(
        file_stream.select("path").writeStream.foreachBatch(load_batch), output, pace
    )

    if not connections.versions():
        return report_table(spark, [], _SUMMARY_SCHEMA)
    return (
        connections.read()
        .groupBy("file_id", "label")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("service") == CATEGORY_FILL_VALUE).alias("n_unknown_service"),
            F.max("src_bytes").alias("max_src_bytes"),
        )
    )
