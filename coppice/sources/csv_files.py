"""Read folders of CSV files with differing column layouts.

Spark's CSV reader applies one file's schema to all files by position, which silently misaligns columns when exports
differ. This module first validates each file against its own first line, then parses the fields with Spark's reader
and maps each row using the column positions of its source file. Both passes split large files across tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count,
    count_if,
    explode,
    format_string,
    from_csv,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from coppice.functions.csv_text import (
    count_fields,
    header_positions,
    header_error,
    is_blank,
    is_control_only,
)
from coppice.operators.joins import lookup_join, table_bytes
from coppice.specs import CsvLayout
from coppice.workspace import checkpoint

# Maximum number of paths inlined in the query plan for file pruning. Pruning avoids opening rejected files and limits
# the extra text scan to irregular files. Beyond this limit, files are filtered by a join.
_MAX_PRUNED_FILES = 200

# The parser preallocates buffers for maxColumns fields. To size them, commas are counted only in lines longer than this.
_DEFAULT_MAX_COLUMNS = 20_480


@dataclass(frozen=True)
class CsvInput:
    """Parsed rows and per-file validation results for a folder of CSV files.

    ``rows`` has the layout's columns as strings. ``files`` has one row per file with its ``path``, ``n_records`` and
    ``problem`` (null if accepted). ``n_rows`` counts the records in accepted files, and ``n_rejected`` counts the
    rejected files. ``first_rejected`` has the ``path`` and ``problem`` of the first few rejected files.
    """

    rows: DataFrame
    files: DataFrame
    n_rows: int
    n_rejected: int
    first_rejected: Sequence[Row]


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: CsvLayout,
    per_file: Mapping[str, Column] | None = None,
) -> CsvInput:
    """Recursively read the CSV files in ``paths``, rejecting those that do not match the layout.

    Blank lines are skipped, empty and missing fields become null, and extra fields are dropped. Values are not trimmed.
    Repeated header lines are treated as records. Zero-byte files are ignored, as they are by Spark.

    ``per_file`` maps column names to expressions on ``path``, evaluated once per file and added to both DataFrames.
    """
    per_file = dict(per_file or {})
    files_df = checkpoint(
        _validate_files(read_lines(spark, paths), layout).withColumns(per_file)
    )
    is_accepted = col("problem").isNull()
    is_irregular = is_accepted & (col("has_invisible_lines") | col("has_late_header"))
    stats = files_df.agg(
        count("problem").alias("n_rejected"),
        count_if(is_irregular).alias("n_irregular"),
        F.max("most_fields").alias("most_fields"),
        F.sum(when(is_accepted, col("n_records"))).alias("n_rows"),
        F.max(when(is_accepted, col("n_fields"))).alias("width"),
        bool_or(is_accepted & col("has_invisible_lines")).alias("has_invisible_lines"),
        bool_or(is_accepted & col("has_late_header")).alias("has_late_headers"),
        table_bytes().alias("n_bytes"),
    ).first()

    field_names = [f"_c{i}" for i in range(stats.width or len(layout.columns))]
    # An extra, unselected column makes the parser pad or truncate lines instead of raising an exception for each one.
    schema = ", ".join(f"{name} string" for name in (*field_names, "_spare"))
    options = {"maxColumns": str(max(stats.most_fields or 0, _DEFAULT_MAX_COLUMNS) + 2)}
    # Spark drops each file's header line. Its warning that the header does not match these field names is expected.
    records_df = (
        _recursive_reader(spark)
        .csv(paths, schema=schema, header=layout.has_header, **options)
        .select(_file_path_column(), *field_names)
    )
    flagged_files_df = (
        files_df.filter(~is_accepted | is_irregular)
        .select("path", "problem")
        .orderBy(is_accepted, "path")
    )
    flagged_files = (
        flagged_files_df.take(_MAX_PRUNED_FILES)
        if stats.n_rejected or stats.n_irregular
        else []
    )
    if pruned_files := [file for file in flagged_files if file.problem]:
        records_df = records_df.filter(
            ~col("path").isin([file.path for file in pruned_files])
        )
    if stats.n_irregular:
        lines_df = (
            _recursive_reader(spark)
            .text(paths)
            .select(_file_path_column(), col("value").alias("line"))
        )
        if len(flagged_files) == stats.n_rejected + stats.n_irregular:
            lines_df = lines_df.filter(
                col("path").isin(
                    [file.path for file in flagged_files if not file.problem]
                )
            )
    if stats.has_invisible_lines:
        records_df = records_df.unionByName(
            _control_char_records(lines_df), allowMissingColumns=True
        )

    accepted_files_df = files_df.filter(is_accepted)
    if layout.has_header:
        normal_header_files_df = accepted_files_df.filter("NOT has_late_header").select(
            "path", "positions", *per_file
        )
        joined_df = lookup_join(
            records_df, normal_header_files_df, ["path"], size_bound=stats.n_bytes
        )
        if stats.has_late_headers:
            late_header_files_df = accepted_files_df.filter("has_late_header").select(
                "path", "first_line", "positions", *per_file
            )
            lines_df = _lines_after_header(
                lookup_join(
                    lines_df, late_header_files_df, ["path"], size_bound=stats.n_bytes
                )
            )
            joined_df = joined_df.unionByName(
                _parse_lines(lines_df, schema, options), allowMissingColumns=True
            )
        joined_df = joined_df.withColumn("fields", array(*field_names))
        value_cols = [
            get("fields", get("positions", i)) for i in range(len(layout.columns))
        ]
    else:
        joined_df = lookup_join(
            records_df,
            accepted_files_df.select("path", *per_file),
            ["path"],
            size_bound=stats.n_bytes,
        )
        value_cols = field_names
    result_df = joined_df.select(*per_file, *value_cols).toDF(
        *per_file, *layout.columns
    )
    validation_df = files_df.select("path", *per_file, "n_records", "problem")
    return CsvInput(
        result_df, validation_df, stats.n_rows or 0, stats.n_rejected, pruned_files
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read all lines as ``path``, ``line`` and a ``position`` that increases monotonically within each file."""
    position = struct(col("_metadata.file_block_start"), monotonically_increasing_id())
    return (
        _recursive_reader(spark)
        .text(paths)
        .select(
            _file_path_column(), position.alias("position"), col("value").alias("line")
        )
    )


def audit_lines(
    lines_df: DataFrame,
    layout: CsvLayout,
    file: str = "path",
    position: str = "position",
) -> DataFrame:
    """Report whether each file is accepted and how many of its lines would be skipped, padded or truncated.

    Records are short or long relative to ``n_fields``, the field count of the file's first non-blank line.
    """
    line = col("line")
    width = col("width")
    n_fields = col("first.width")
    width_counts_df = (
        lines_df.withColumn("width", when(~is_blank(line), count_fields(line)))
        .groupBy(file, "width")
        .agg(
            count("*").alias("n"),
            F.min(struct(position, "width", "line")).alias("first"),
        )
        .withColumn(
            "first",
            F.min(when(width.isNotNull(), col("first"))).over(Window.partitionBy(file)),
        )
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    file_stats_df = width_counts_df.groupBy(file).agg(
        F.min("first").alias("first"),
        F.sum("n").alias("n_lines"),
        count_lines_where(width.isNull()).alias("n_blank"),
        count_lines_where(width < n_fields).alias("n_short"),
        count_lines_where(width > n_fields).alias("n_long"),
    )
    return file_stats_df.select(
        file,
        _rejection_reason(col("first.line"), layout).isNull().alias("accepted"),
        n_fields.alias("n_fields"),
        "n_lines",
        "n_blank",
        _records(col("n_lines") - col("n_blank"), layout).alias("n_records"),
        "n_short",
        "n_long",
    )


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("path")


def _records(n_non_blank_lines: Column, layout: CsvLayout) -> Column:
    return greatest(n_non_blank_lines - int(layout.has_header), lit(0))


def _rejection_reason(first_line: Column, layout: CsvLayout) -> Column:
    """Return a file's rejection reason based on its first non-blank line, or null if the file is accepted."""
    if layout.has_header:
        reason = header_error(first_line, layout.columns)
    else:
        n_actual = count_fields(first_line)
        n_expected = len(layout.columns)
        reason = when(
            n_actual != n_expected,
            format_string(f"%d fields instead of {n_expected}", n_actual),
        )
    return when(first_line.isNull(), "only blank lines").otherwise(reason)


def _validate_files(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return one validation row per file. Partial aggregation means each task shuffles one row per file it reads."""
    line = col("line")
    first_line = col("first_line")
    non_blank_position = when(~is_blank(line), col("position"))
    long_line_field_count = when(
        octet_length(line) > _DEFAULT_MAX_COLUMNS, regexp_count(line, lit(",")) + 1
    )
    file_stats_df = lines_df.groupBy("path").agg(
        min_by(line, non_blank_position).alias("first_line"),
        _records(count(non_blank_position), layout).alias("n_records"),
        F.max(long_line_field_count).alias("most_fields"),
        bool_or(is_control_only(line)).alias("has_invisible_lines"),
        (min_by(is_blank(line), "position") & layout.has_header).alias(
            "has_late_header"
        ),
    )
    validation_cols = {
        "n_fields": count_fields(first_line),
        "problem": _rejection_reason(first_line, layout),
    }
    if layout.has_header:
        validation_cols["positions"] = header_positions(first_line, layout.columns)
    return file_stats_df.withColumns(validation_cols)


def _control_char_records(lines_df: DataFrame) -> DataFrame:
    """Recover lines of only tabs or control characters, which Spark's parser skips, as single-field records."""
    return lines_df.filter(is_control_only(col("line"))).withColumnRenamed(
        "line", "_c0"
    )


def _lines_after_header(lines_df: DataFrame) -> DataFrame:
    """Return the data lines of files with leading blank lines. Each input row must include its file's ``first_line``.

    Spark only looks for a header in a file's first split, but here it can be in any split. Records are unordered, so
    dropping any one line equal to the header is enough. Matches are counted per partition, and the count is
    decremented in the first partition that has one.
    """
    non_blank_df = lines_df.filter(~is_blank(col("line")))
    matches_header = col("line") == col("first_line")
    header_counts_df = (
        non_blank_df.filter(matches_header)
        .groupBy(*non_blank_df.columns, spark_partition_id().alias("_task"))
        .count()
    )
    is_first_partition = (
        row_number().over(Window.partitionBy("path").orderBy("_task")) == 1
    )
    repeated_headers_df = header_counts_df.withColumn(
        "count", col("count").cast("int") - is_first_partition.cast("int")
    )
    repeated_headers_df = repeated_headers_df.select(
        *non_blank_df.columns, explode(array_repeat(lit(0), "count")).alias("_copy")
    ).drop("_copy")
    return (
        non_blank_df.filter(~matches_header)
        .unionByName(repeated_headers_df)
        .drop("first_line")
    )


def _parse_lines(
    lines_df: DataFrame, schema: str, options: Mapping[str, str]
) -> DataFrame:
    line = col("line")
    parsed_df = lines_df.withColumn(
        "_fields", from_csv(when(~is_control_only(line), line), schema, options)
    )
    return parsed_df.select("*", "_fields.*").withColumn(
        "_c0", when(is_control_only(line), line).otherwise(col("_c0"))
    )
