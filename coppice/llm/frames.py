"""DataFrame helpers shared by the operators: materialization, skew-safe joins, and avoiding column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coppice.operators.joins import lookup_join
from coppice.sources.paths import escape_glob
from coppice.workspace import resolve_output_folder

_SMALL_TABLE_BYTES = 2**20


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame as a new Parquet table, in the shared folder by default, and read it back.

    Unlike a checkpoint, the table compresses well and supports column pruning.
    """
    folder = resolve_output_folder(df.sparkSession, folder)
    df.write.option("parquet.block.size", 16 * 2**20).parquet(
        folder, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table with one row per key. Broadcast it if small, otherwise salt the hot keys."""
    return lookup_join(df, lookup_df, [join_key], how, _SMALL_TABLE_BYTES)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name."""
    nested_df = df.select(F.struct("*").alias("row"), struct.alias("new"))
    return unwrap_struct(
        nested_df,
        "row",
        **{
            name: col("new").getField(name)
            for name in nested_df.schema["new"].dataType.names
        },
    )


def unwrap_struct(df: DataFrame, struct_col: str, /, **columns: Column) -> DataFrame:
    """Flatten the struct that isolates the caller's columns, then append ``columns``, replacing same-named fields."""
    overridden_names = {name.lower() for name in columns}
    field_names = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in overridden_names
    ]
    fields = [col(struct_col).getField(name).alias(name) for name in field_names]
    return df.select(*fields, *(column.alias(name) for name, column in columns.items()))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
