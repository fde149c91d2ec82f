"""Jobs that build load-test tables by replicating, subsetting or repartitioning the data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from coppice.datasets import (
    CONNECTIONS,
    SWEEP_BASE_ROWS,
    VIEWING,
    VIEWING_REPLICATION_FACTOR,
)
from coppice.operators.cleaning import clean, fill_categories
from coppice.operators.profiling import subset_coverage
from coppice.operators.volume import (
    first_n_by_key,
    nth_smallest,
    rebalance,
    replicate,
    replicate_balanced,
)
from coppice.sources.stored_table import (
    rows_per_partition,
    scan_by_file,
    overwrite_table,
)
from coppice.sources.tables import read_table
from coppice.specs import Parallelism
from coppice.workspace import resolve_output_folder

# Target maximum rows per load-test file. Above this, the file count grows beyond the cluster's task count.
_ROWS_PER_FILE = 20_000_000

# Round-robin distribution gives every file the full value range, so Parquet statistics would not enable data skipping.
_NO_STATISTICS = {
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}


def replicate_viewing_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    copies: int = VIEWING_REPLICATION_FACTOR,
) -> DataFrame:
    """Replicate the cleaned history (32x by default) for repeated training runs, and count each distinct row's copies.

    Each run overwrites ``output/copies`` with evenly sized files. The file count is a multiple of the core count, so
    that no core is idle during the last wave of write or count tasks.
    """
    history = clean(
        read_table(spark, data_dir, "viewing_history"), VIEWING, keep=["session_id"]
    )
    n_rows = history.count()
    cores = Parallelism().available_cores(spark)
    parallelism = Parallelism(
        min_partitions=cores * math.ceil(n_rows * copies / (cores * _ROWS_PER_FILE)),
        cores=cores,
    )
    replicated = overwrite_table(
        replicate_balanced(history, n_rows, copies, parallelism),
        f"{resolve_output_folder(spark, output)}/copies",
        _NO_STATISTICS,
    )
    return (
        scan_by_file(replicated, cores)
        .groupBy(*replicated.columns)
        .agg(count("*").alias("copies"))
    )


def replicate_connection_records(
    spark: SparkSession, data_dir: str, copies: int = 4
) -> DataFrame:
    """Replicate the raw connection records, to load test a cluster without changing the data distribution."""
    return replicate(read_table(spark, data_dir, "connection_records"), copies)


def connection_base_rows(
    spark: SparkSession, data_dir: str, base_rows: int = SWEEP_BASE_ROWS
) -> DataFrame:
    """Return the earliest ``base_rows`` connections, cleaned, as a deterministic base dataset for scaling runs."""
    records = read_table(spark, data_dir, "connection_records")
    return clean(
        first_n_by_key(records, "record_id", base_rows), CONNECTIONS, keep=["record_id"]
    )


def base_rows_coverage(
    spark: SparkSession, data_dir: str, base_rows: int = SWEEP_BASE_ROWS
) -> DataFrame:
    """Compare label and category frequencies in the base dataset with the full table, to expose gaps and bias."""
    records = read_table(spark, data_dir, "connection_records")
    in_base = col("record_id") <= nth_smallest(records, "record_id", base_rows)
    return subset_coverage(
        fill_categories(records, CONNECTIONS.categories), CONNECTIONS.indexed, in_base
    )


def rebalance_viewing_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parallelism: Parallelism = Parallelism(
        cores=3, tasks_per_core=1, min_partitions=80
    ),
) -> DataFrame:
    """Repartition the history evenly, write it to ``output/rebalanced``, and return the row count per partition."""
    history = read_table(spark, data_dir, "viewing_history")
    rebalanced = overwrite_table(
        rebalance(history, parallelism),
        f"{resolve_output_folder(spark, output)}/rebalanced",
    )
    return rows_per_partition(rebalanced, parallelism.partitions(spark))
