"""Helpers for creating, unioning and unpivoting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lit,
    posexplode,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from coppice.functions.literals import array_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding each row's source name as a leading ``source`` column."""
    return union_all(
        df.select(lit(name).alias("source"), "*") for name, df in sources.items()
    )


def stack_columns(
    df: DataFrame, columns: Sequence[Column | str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows with the ``keep`` columns, the source column's index (``slot``) and its ``value``."""
    return df.select(*keep, posexplode(array(*columns)).alias("slot", "value"))


def slot_name(column_names: Sequence[str]) -> Column:
    """Map an unpivoted row's ``slot`` to its source column name."""
    return get(array_literal(column_names), "slot")


def sum_by_slot(counts_df: DataFrame, n_slots: int) -> DataFrame:
    """Group by ``slot`` and sum all other columns. Slots without rows are zero-filled, even if the input is empty."""
    slots_df = counts_df.sparkSession.range(n_slots, numPartitions=1).select(
        col("id").cast("int").alias("slot")
    )
    sum_aggs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in counts_df.columns
        if name != "slot"
    ]
    return (
        counts_df.unionByName(slots_df, allowMissingColumns=True)
        .groupBy("slot")
        .agg(*sum_aggs)
    )


def content_digest(df: DataFrame) -> str:
    """Return a string with the row count and checksum, independent of row order and partitioning."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28, 0)")
    return "{} rows, checksum {}".format(*df.agg(count("*"), F.sum(row_hash)).first())


def report_table(
    spark: SparkSession, records: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small number of driver-side records, such as timings or tree nodes.

    The records are transferred through Arrow, so collecting them needs neither Spark tasks nor Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = list(records)
    columns = {
        name: [record[idx] for record in records]
        for idx, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
