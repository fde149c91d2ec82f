"""Glob utilities for any Hadoop-compatible file system configured in Spark."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    sc = spark.sparkContext
    glob_path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = glob_path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(
        glob_path
    )
    return sorted(status.getPath().toString() for status in matches or ())
