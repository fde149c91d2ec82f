"""Jobs that read folders of CSV exports and captures."""

import logging

from pyspark.sql import DataFrame, SparkSession

from coppice.datasets import CONNECTION_CSV, VIEWING_CSV
from coppice.sources.csv_files import CsvInput, audit_lines, read_csv, read_lines
from coppice.sources.stored_table import VersionedTable
from coppice.specs import CsvLayout
from coppice.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

_MAX_LOGGED_EXAMPLES = 20


def read_csv_with_audit(
    spark: SparkSession, folder: str, layout: CsvLayout, output: str | None
) -> CsvInput:
    """Read a CSV folder, write per-file validation results to ``output/files``, and warn about rejected files."""
    csv_input = read_csv(spark, folder, layout)
    audit_path = f"{resolve_output_folder(spark, output)}/files"
    VersionedTable(spark, audit_path).replace(csv_input.files)
    if csv_input.n_rejected:
        logger.warning(
            "rejected %d file(s); each is listed with its problem in %s",
            csv_input.n_rejected,
            audit_path,
        )
        for file in csv_input.first_rejected[:_MAX_LOGGED_EXAMPLES]:
            logger.warning("among them %s: %s", file.path, file.problem)
    return csv_input


def read_viewing_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read a folder of viewing exports by header name, keeping the eleven columns that the classifier needs."""
    return read_csv_with_audit(spark, folder, VIEWING_CSV, output).rows


def read_connection_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read a folder of headerless connection captures, naming their 42 columns by position."""
    return read_csv_with_audit(spark, folder, CONNECTION_CSV, output).rows


def audit_viewing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Report which viewing exports would be rejected, and how many lines would be skipped, padded or truncated."""
    return audit_lines(read_lines(spark, folder), VIEWING_CSV)


def audit_connection_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Report which connection captures would be rejected, and how many lines would be skipped, padded or truncated."""
    return audit_lines(read_lines(spark, folder), CONNECTION_CSV)
