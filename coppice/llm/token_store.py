"""ORC storage for token ids, sorted by document id.

A store is a directory with two tables. ``tokens`` has one file per document id range (a shard) and one row per
document. ORC stores a stripe's token ids as a single run-length encoded integer stream, and writes an index entry with
``doc_id`` min/max statistics and a Bloom filter every ``row_index_stride`` rows. ``shards`` has one row per shard, with
its global token offset. It is written last, so a store without it is incomplete and cannot be read.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, xxhash64

from coppice.llm.arrays import to_list_array, slice_by_bytes
from coppice.llm.frames import select_id_and_text
from coppice.llm.tokenizing import ENCODED_BYTES, shared_encoder
from coppice.operators.joins import lookup_join
from coppice.sources.paths import escape_glob

_TOKENS_SCHEMA = (
    "doc_id long, shard long, shard_offset long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard long, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. A stripe is the smallest unit a task reads, and a row group the smallest a lookup decodes."""

    stripe_bytes: int = 16 * 2**20
    row_index_stride: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",  # enables the more compact RLE v2 encoding
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 256,  # each row is a whole document, so a few rows can fill a stripe
            "orc.create.index": True,
            "orc.row.index.stride": self.row_index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


class TokenStore:
    """A token store rooted at ``folder``, on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        layout: OrcLayout = OrcLayout(),
    ) -> "TokenStore":
        """Encode each full text with the tokenizer at ``tokenizer_path``, append ``eos_id``, and write a new store.

        Null text is treated as empty and produces only the EOS token. Every row is stored: rows with the same id are
        ordered by a hash of their text, and null ids sort last. Other columns are ignored. Empty input produces an
        empty store. An existing store is never overwritten.
        """
        encoder = shared_encoder(self.spark, tokenizer_path)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_id = TaskContext.get().partitionId()
            tokens_written = 0
            for batch in batches:
                for rows in slice_by_bytes(batch["text"], ENCODED_BYTES):
                    ids, offsets = encoder.get().encode(batch["text"][rows], eos_id)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows],
                            "shard": np.full(len(offsets) - 1, shard_id),
                            "shard_offset": tokens_written + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": to_list_array(ids, offsets),
                        }
                    )
                    tokens_written += len(ids)

        # Sort before encoding: range partitioning samples its input, which would otherwise encode everything twice.
        sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
        shards = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shards.mapInArrow(encode_shard, _TOKENS_SCHEMA).write.options(
            **layout.options()
        ).orc(f"{self.folder}/tokens")

        shard_stats = self._table("tokens", _TOKENS_SCHEMA).groupBy("shard")
        shard_stats = shard_stats.agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        shard_stats.withColumn("start", start_offset).write.orc(f"{self.folder}/shards")
        return self

    def shards(self) -> DataFrame:
        """Return one row per shard file with its document id range, size and global token offset (``start``)."""
        return self._table("shards", _SHARDS_SCHEMA)

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every document.

        Large files are split across tasks at stripe boundaries. Filters on ``doc_id`` are pushed down to the ORC scan.
        """
        return self._with_starts(self._table("tokens", _TOKENS_SCHEMA))

    def documents(self, doc_ids: Sequence[int]) -> DataFrame:
        """Look up documents by id, using statistics and Bloom filters to skip files, stripes and row groups."""
        return self._with_starts(
            self._table("tokens", _TOKENS_SCHEMA).filter(
                col("doc_id").isin(list(doc_ids))
            )
        )

    def _with_starts(self, tokens: DataFrame) -> DataFrame:
        joined = lookup_join(tokens, self.shards().select("shard", "start"), ["shard"])
        return joined.select(
            "doc_id",
            (col("start") + col("shard_offset")).alias("start"),
            "n_tokens",
            "ids",
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).orc(escape_glob(f"{self.folder}/{name}"))
