"""Versioned Parquet tables that tolerate interrupted writes.

A table is a folder with one subfolder, called a part, per write: ``<version>-<full|append|upsert>-<attempt>``. A part
compacted from several appends is named ``<version>-merged<tier>from<first version>-<attempt>``. A part is committed
only once Spark writes its ``_SUCCESS`` marker, and nothing is ever overwritten or deleted. Writes are therefore atomic,
and retrying a write with the same version is a no-op. Concurrent writers are not supported.
"""

import math
import re
import uuid
from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, regexp_extract, row_number
from pyspark.sql.types import StructType

from coppice.operators.joins import lookup_join
from coppice.operators.shaping import union_all
from coppice.sources.paths import find_paths, escape_glob

_PART_PATH_PATTERN = re.compile(
    r".*/(?P<version>\d+)-(?:(?P<kind>full|append|upsert)|merged(?P<tier>\d+)from(?P<first>\d+))-\w+"
)


class _Part(NamedTuple):
    """A part covering versions ``first`` through ``version``, whose rows have been compacted ``tier`` times."""

    version: int
    first: int
    kind: str
    tier: int
    path: str

    @classmethod
    def at(cls, path: str) -> "_Part | None":
        if not (match := _PART_PATH_PATTERN.fullmatch(path)):
            return None
        first_version = (
            -1 if match["kind"] == "full" else int(match["first"] or match["version"])
        )
        return cls(
            int(match["version"]),
            first_version,
            match["kind"] or "append",
            int(match["tier"] or 0),
            path,
        )


class VersionedTable:
    """A versioned table in ``folder``. If a ``key`` is given, added rows are upserted on that key.

    Adding writes only the new rows. A keyed table uses merge-on-read and is fully compacted once ``max_changes``
    upserts accumulate. An unkeyed table uses tiered compaction, merging every ``max_changes`` parts of one tier into a
    single part of the next, so read and write amplification both grow only logarithmically.

    With ``sole_writer``, the folder is listed once and later writes are tracked in memory, which suits a long-running
    stream. ``write_options`` are passed to Spark's Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        max_changes: int = 16,
        sole_writer: bool = False,
        write_options: Mapping[str, object] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._key = list(key)
        self._max_changes = max_changes
        self._write_options = {
            **(write_options or {}),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        self._known_parts = self._list_parts() if sole_writer else None

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted({part.version for part in self._parts()})

    def next_version(self) -> int:
        """Return the next version number, or 1 for a new table."""
        return max(self.versions(), default=0) + 1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``. Later writes do not affect the result."""
        base_part, *delta_parts = self._live_parts(version)
        if all(part.kind == "append" for part in delta_parts):
            return self._scan(base_part, *delta_parts)
        if not self._key:
            raise ValueError(
                f"the table in {self._folder} holds upserts, so it can only be read with its key"
            )
        base_df = self._scan(base_part)
        updates_df = self._latest_per_key(delta_parts, base_df.schema)
        return updates_df.unionByName(
            lookup_join(base_df, updates_df.select(*self._key), self._key, "left_anti")
        )

    def written_at(self, version: int) -> DataFrame:
        """Read only the rows written in ``version``."""
        return self._scan(
            next(part for part in self._parts() if part.version == version)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Overwrite the table with ``df``. Return False without evaluating it if ``version`` was already written."""
        return self._write_once(df, version, "full")

    def add(self, df: DataFrame, version: int | None = None) -> bool:
        """Append ``df``, or upsert it (one row per key) into a keyed table. See :meth:`replace` for the return value."""
        was_written = self._write_once(df, version, "upsert" if self._key else "append")
        if not self._key:
            self._merge_appends()
        elif len(self._live_parts()) > self._max_changes:
            self.compact()
        return was_written

    def compact(self) -> None:
        """Rewrite the current version as a single part so that reads need no merge. The data is unchanged."""
        parts = self._live_parts()
        if len(parts) > 1:
            self._write(self.read().hint("rebalance"), parts[-1].version, "full")

    def superseded_paths(self) -> list[str]:
        """Return the part paths used only by older versions, which a retention job can delete once they have no readers."""
        live_parts = self._live_parts()
        return [part.path for part in self._parts() if part not in live_parts]

    def _write_once(self, df: DataFrame, version: int | None, kind: str) -> bool:
        latest_version = max(self.versions(), default=None)
        if version is None:
            version = (latest_version or 0) + 1
        elif latest_version is not None and version <= latest_version:
            return False
        self._write(df, version, kind)
        return True

    def _merge_appends(self) -> None:
        for tier in count():
            parts = [
                part
                for part in self._live_parts()
                if (part.kind, part.tier) == ("append", tier)
            ]
            if len(parts) < max(self._max_changes, 2):
                return
            kind = f"merged{tier + 1}from{parts[0].first}"
            self._write(self._scan(*parts).hint("rebalance"), parts[-1].version, kind)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        path = f"{self._folder}/{version:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        df.write.options(**self._write_options).parquet(path)
        if self._known_parts is not None:
            self._known_parts = [*self._known_parts, _Part.at(path)]

    def _parts(self) -> list[_Part]:
        """Return the committed parts, oldest first. A compacted part sorts after the last version it covers."""
        return self._list_parts() if self._known_parts is None else self._known_parts

    def _list_parts(self) -> list[_Part]:
        markers = find_paths(self._spark, f"{escape_glob(self._folder)}/*/_SUCCESS")
        parts = filter(
            None, (_Part.at(marker.removesuffix("/_SUCCESS")) for marker in markers)
        )
        return sorted(parts, key=lambda part: (part.version, -part.first))

    def _live_parts(self, version: int | None = None) -> list[_Part]:
        """Return the minimal set of parts for a version. If a write was committed twice, only one attempt is used."""
        live_parts = []
        max_version = math.inf if version is None else version
        for part in reversed(self._parts()):
            if part.version <= max_version:
                live_parts.append(part)
                max_version = part.first - 1
        if not live_parts:
            raise FileNotFoundError(
                f"no complete version of the table in {self._folder}"
            )
        return live_parts[::-1]

    def _latest_per_key(
        self, upsert_parts: Sequence[_Part], schema: StructType
    ) -> DataFrame:
        """Return the latest row per key. Keys are unique within a part, so window size is bounded by the part count."""
        part_dfs = [
            self._spark.read.schema(schema).parquet(escape_glob(part.path))
            for part in upsert_parts
        ]
        if len(part_dfs) == 1:
            return part_dfs[0]
        union_df = union_all(
            df.withColumn("_part", lit(i)) for i, df in enumerate(part_dfs)
        )
        recency_rank = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc("_part"))
        )
        return (
            union_df.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_part", "_age")
        )

    def _scan(self, *parts: _Part) -> DataFrame:
        return self._spark.read.parquet(*(escape_glob(part.path) for part in parts))


def overwrite_table(
    df: DataFrame, folder: str, write_options: Mapping[str, object] | None = None
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and return the data read back from storage."""
    table = VersionedTable(df.sparkSession, folder, write_options=write_options)
    table.replace(df)
    return table.read()


def scan_by_file(stored_df: DataFrame, cores: int) -> DataFrame:
    """Read a table with roughly one task per file. It must come from a single write with evenly sized files.

    Spark packs files into tasks by bytes, so highly compressed files can give a task several times the intended row
    count. Spark also spreads each scan across all cores, so each scan here is limited to at most ``cores`` files.
    """
    files = sorted(escape_glob(unquote(uri)) for uri in stored_df.inputFiles())
    reader = stored_df.sparkSession.read.schema(stored_df.schema)
    return union_all(
        reader.parquet(*files[start : start + cores])
        for start in range(0, len(files), cores)
    )


def rows_per_partition(stored_df: DataFrame, n_partitions: int) -> DataFrame:
    """Count rows per write partition, including empty partitions, for a table stored in a single write.

    Spark includes the partition ID in each output file name, so the table needs no column for it.
    """
    file_counts_df = stored_df.groupBy(col("_metadata.file_name").alias("name")).agg(
        F.count("*").alias("n_rows")
    )
    non_empty_df = file_counts_df.select(
        regexp_extract("name", r"^part-(\d+)", 1).cast("int").alias("partition_no"),
        "n_rows",
    )
    zero_counts_df = stored_df.sparkSession.range(n_partitions).select(
        col("id").cast("int"), lit(0)
    )
    partition_counts_df = (
        non_empty_df.union(zero_counts_df)
        .groupBy("partition_no")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return partition_counts_df.withColumn(
        "total_rows", stored_df.agg(F.count("*")).scalar()
    )
