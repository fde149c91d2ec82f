"""Count billions of hashed keys across a corpus and join the counts back to the documents.

One Spark row per shingle or anchor would be many times larger than the text. Instead, documents are partitioned into
blocks of a few megabytes. Each block pre-aggregates its keys and sends them as packed arrays to buckets, which sum the
counts and return only the duplicate keys. A block sends each key once, regardless of its frequency. As the corpus
grows, blocks and buckets increase in number rather than size (see :mod:`coppice.llm.exchange`).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from coppice.llm.arrays import ROW_BYTES, Texts
from coppice.llm.exchange import FAN_OUT, PACKED_SCHEMA, Counts, Hop, plan_hops
from coppice.llm.frames import quoted_col

BLOCK_BYTES = 3 * 2**20

# A task processes one block at a time, so these only trade task duration against the number of shuffle files.
_BLOCKS_PER_TASK = 6
_MAX_TASKS = 100_000


class DuplicateKeyStats(NamedTuple):
    """Corpus-wide statistics for a block's keys that occur more than once and have a canonical location."""

    n_buckets: int
    totals: Counts

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the duplicate keys in ``hashes``, with their counts and canonical locations."""
        indices, entries = self.totals.find(_to_bucketed_keys(hashes, self.n_buckets))
        return indices, entries.counts.astype(np.int64), entries.homes


class Blocks:
    """Documents hash-partitioned into blocks by id and text, to avoid skew from sources or duplicates.

    A task receives each block as a table of ``doc_id``, ``text`` and an ``others`` struct of all columns except the
    text, in a deterministic order. All passes within a query reuse the same shuffle.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        df = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            col("text").cast("string").cast("binary").alias("text"),
            struct(
                *(quoted_col(name) for name in docs.columns if name.lower() != "text")
            ).alias("others"),
        )
        total_bytes = (
            df.agg(
                F.sum(zeroifnull(octet_length("text")).cast("long") + ROW_BYTES)
            ).first()[0]
            or 0
        )
        cores = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(-(-total_bytes // block_bytes), cores)
        self._n_tasks = max(min(self.count // _BLOCKS_PER_TASK, _MAX_TASKS), cores)
        self.others_type = df.schema["others"].dataType
        self._rows = df.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(self.count))
        )

    def combine(
        self,
        side_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the documents with ``side_df`` on ``block`` and call ``func(block_id, documents, side_rows)``."""

        def process_block(
            key: tuple, documents: pa.Table, side_rows: pa.Table
        ) -> pa.Table:
            return func(key[0].as_py(), _sort_documents(documents), side_rows)

        return (
            self._grouped(self._rows, "block")
            .cogroup(self._grouped(side_df, "block"))
            .applyInArrow(process_block, schema)
        )

    def tally(
        self,
        extract_keys: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
        func: Callable[[int, pa.Table, DuplicateKeyStats], pa.Table],
        schema: StructType | str,
        fan_out: int = FAN_OUT,
    ) -> DataFrame:
        """Count keys across the corpus, then call ``func(block_id, documents, stats)`` for every block.

        ``extract_keys`` returns the 64-bit hash and 16-bit location of every occurrence in a block. A key's canonical
        location is its minimum (block, location) pair. About one key in 5,000 collides with another in its bucket,
        consistently across blocks: counts may be too high but never too low, and equal keys always get equal results.
        """
        first_hop, *remaining_hops = plan_hops(self.count, fan_out)
        n_buckets = first_hop.fan_out * first_hop.n_buckets

        def build_requests(key: tuple, documents: pa.Table) -> pa.Table:
            block_id, (hashes, locations) = key[0].as_py(), extract_keys(
                Texts.of(_sort_documents(documents)["text"])
            )
            return first_hop.ask(
                block_id,
                Counts.of_block(
                    block_id, _to_bucketed_keys(hashes, n_buckets), locations
                ),
            )

        def apply_responses(
            block_id: int, documents: pa.Table, responses: pa.Table
        ) -> pa.Table:
            return func(
                block_id,
                documents,
                DuplicateKeyStats(n_buckets, first_hop.answered(responses)),
            )

        requests_df = self._grouped(self._rows, "block").applyInArrow(
            build_requests, PACKED_SCHEMA
        )
        responses_df = self._answers(requests_df, [first_hop, *remaining_hops])
        return self.combine(
            responses_df.withColumnRenamed("sender", "block"), apply_responses, schema
        )

    def _answers(self, requests_df: DataFrame, hops: Sequence[Hop]) -> DataFrame:
        """Resolve count requests recursively across ``hops``.

        The final hop responds with its own totals. Intermediate hops forward partial totals and relay the responses.
        """
        hop, *remaining_hops = hops

        def aggregate_counts(key: tuple, requests: pa.Table) -> pa.Table:
            senders, entries = hop.asked(requests)
            return hop.answer(
                key[0].as_py(), senders, entries.keys, entries.added_up().repeated()
            )

        def forward_requests(key: tuple, requests: pa.Table) -> pa.Table:
            return remaining_hops[0].ask(
                key[0].as_py(), hop.asked(requests)[1].added_up()
            )

        def relay_responses(
            key: tuple, requests: pa.Table, responses: pa.Table
        ) -> pa.Table:
            senders, entries = hop.asked(requests)
            return hop.answer(
                key[0].as_py(),
                senders,
                entries.keys,
                remaining_hops[0].answered(responses),
            )

        by_receiver = self._grouped(requests_df, "receiver")
        if not remaining_hops:
            return by_receiver.applyInArrow(aggregate_counts, PACKED_SCHEMA)
        responses_df = self._answers(
            by_receiver.applyInArrow(forward_requests, PACKED_SCHEMA), remaining_hops
        )
        return by_receiver.cogroup(self._grouped(responses_df, "sender")).applyInArrow(
            relay_responses, PACKED_SCHEMA
        )

    def _grouped(self, df: DataFrame, id_col: str) -> GroupedData:
        """Group by block or bucket id, assigning ids to partitions round-robin. Hashing would double some tasks' load."""
        return (
            df.withColumn(id_col, col(id_col).cast("int"))
            .repartitionById(self._n_tasks, id_col)
            .groupBy(id_col)
        )


def _sort_documents(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _to_bucketed_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each hash with the bucket id they map to."""
    return (
        (hashes >> 32) * np.uint64(n_buckets) >> 32 << 32 | hashes & 0xFFFFFFFF
    ).view(np.int64)
