"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A piece boundary can depend on text arbitrarily far away, so the chunks of a document cannot be encoded independently.
Instead, each chunk is reduced to a small transfer matrix, a max-plus scan over the document's matrices determines which
piece spans each chunk boundary, and each chunk then segments its part of the best path (see
:mod:`coppice.llm.lattice`). Smaller documents are a single chunk with no unknown state and need no shuffle.
"""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from coppice.llm.arrays import Texts, to_list_array
from coppice.llm.frames import materialize, unwrap_struct
from coppice.llm.lattice import SPACE, Lattice, best_states
from coppice.llm.tasks import WorkerSingleton, batched_text_udf
from coppice.llm.tokenizing import ENCODED_BYTES, WordCache

LARGE_TEXT_CHARS = 2**15
CHUNK_CHARS = 2**12

_CHUNKS_TYPE = pa.list_(
    pa.struct({"before": pa.string(), "body": pa.string(), "after": pa.string()})
)
_OVERHANGS_TYPE = pa.list_(pa.int64())
_TRANSFER_TYPE = pa.struct(
    {
        "entries": _OVERHANGS_TYPE,
        "exits": _OVERHANGS_TYPE,
        "scores": pa.list_(pa.float64()),
    }
)


class SentencePieceTokenizer:
    """Tokenizer for a unigram or BPE model. The file is read on the driver and broadcast, so executors need no copy."""

    def __init__(self, spark: SparkSession, path: str):
        self._codec = WorkerSingleton(spark, Codec, Path(path).read_bytes())

    def encode(
        self,
        docs: DataFrame,
        giant_chars: int = LARGE_TEXT_CHARS,
        chunk_chars: int = CHUNK_CHARS,
    ) -> DataFrame:
        """Add ``ids``, the token ids of the full text. Texts of ``giant_chars`` or longer are split across tasks.

        For a BPE model, the ids match the ``sentencepiece`` library for any ``chunk_chars``. For a unigram model, they
        are a highest-scoring segmentation. Out-of-vocabulary characters use byte fallback, or a single unknown id if
        the model has no byte pieces. Null or empty text produces no ids. Every row is encoded regardless of its id, and
        empty input produces an empty result.
        """
        codec = self._codec
        rows = docs.select(struct("*").alias("row"))
        text = col("row.text").cast("string")
        is_large = coalesce(F.length(text) >= giant_chars, lit(False))

        encode_udf = batched_text_udf(
            lambda texts: codec.get().encode(texts), "array<int>", ENCODED_BYTES
        )
        small_encoded = rows.where(~is_large).withColumn("ids", encode_udf(text))
        large_docs = materialize(
            rows.where(is_large).withColumn("key", monotonically_increasing_id())
        )
        token_ids = self._encode_in_chunks(
            large_docs.select("key", text.alias("text")), chunk_chars
        )
        # A large text can normalise to an empty string, in which case it has no chunks.
        large_encoded = large_docs.join(token_ids, "key", "left").select(
            "row", coalesce("ids", array()).alias("ids")
        )
        return unwrap_struct(
            small_encoded.unionByName(large_encoded), "row", ids=col("ids")
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Null input returns null.

        The result is the original text after model normalisation, except that U+2581, the model's whitespace marker,
        decodes to a space. Control ids are dropped, out-of-range ids decode to the unknown token, and invalid UTF-8
        bytes decode to U+FFFD.
        """
        codec = self._codec

        def decode_batch(column: pa.Array) -> pa.Array:
            return codec.get().decode(column)

        return arrow_udf(decode_batch, "string")(ids)

    def _encode_in_chunks(self, large_docs: DataFrame, chunk_chars: int) -> DataFrame:
        codec = self._codec

        def compute_transfer_matrices(
            before: pa.Array, body: pa.Array, after: pa.Array
        ) -> pa.Array:
            transfers = codec.get().lattice.transfers(
                zip(before.to_pylist(), body.to_pylist(), after.to_pylist())
            )
            return pa.array(
                [
                    (entries, exits, scores.ravel())
                    for entries, exits, scores in transfers
                ],
                _TRANSFER_TYPE,
            )

        split_udf = batched_text_udf(
            lambda texts: codec.get().split(texts, chunk_chars),
            from_arrow_type(_CHUNKS_TYPE),
        )
        transfer_udf = arrow_udf(
            compute_transfer_matrices, from_arrow_type(_TRANSFER_TYPE)
        )
        segment_udf = batched_text_udf(
            lambda texts: codec.get().segment(texts), "array<int>", ENCODED_BYTES
        )

        chunks = large_docs.select(
            "key", posexplode(split_udf("text")).alias("number", "chunk")
        ).repartition("key", "number")
        chunks = materialize(
            chunks.select(
                "*",
                transfer_udf("chunk.before", "chunk.body", "chunk.after").alias(
                    "transfer"
                ),
            )
        )
        overhangs = (
            chunks.select("key", "number", "transfer.*")
            .groupBy("key")
            .applyInArrow(_scan, "key long, number int, entry long, exit long")
        )
        length = F.length("chunk.body") - col("entry") + col("exit")
        aligned_text = substring(
            concat("chunk.body", "chunk.after"), col("entry") + 1, length
        )
        encoded = chunks.join(overhangs, ["key", "number"]).select(
            "key", "number", segment_udf(aligned_text).alias("ids")
        )
        sorted_chunks = sort_array(collect_list(struct("number", "ids")))
        return encoded.groupBy("key").agg(flatten(sorted_chunks["ids"]).alias("ids"))


def _scan(chunks: pa.Table) -> pa.Table:
    """Scan a document's transfer matrices to find how far the best path's pieces extend past each chunk boundary."""
    chunks = chunks.sort_by("number")
    entries, exits, scores = (
        chunks[name].to_numpy() for name in ("entries", "exits", "scores")
    )
    states = best_states(
        [flat.reshape(len(rows), -1) for flat, rows in zip(scores, entries)]
    )
    overhangs = [0, *(int(columns[state]) for columns, state in zip(exits, states[1:]))]
    return pa.table(
        {
            "key": chunks["key"],
            "number": chunks["number"],
            "entry": overhangs[:-1],
            "exit": overhangs[1:],
        }
    )


class Codec:
    """Per-worker encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        self.lattice = Lattice(model)
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._cache = WordCache(self.lattice.segment)

        def decode_piece(piece_id: int, piece: str) -> bytes:
            if processor.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            is_special = processor.is_control(piece_id) or processor.is_unknown(
                piece_id
            )
            return (
                processor.decode([piece_id])
                if is_special
                else piece.replace(SPACE, " ")
            ).encode()

        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        surfaces = [
            decode_piece(piece_id, piece) for piece_id, piece in enumerate(pieces)
        ]
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_silent = np.array([not surface for surface in surfaces])
        self._has_added_space = np.array(
            [adds_dummy_prefix and piece.startswith(SPACE) for piece in pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self.segment(pa.array(self._normalized(texts), pa.binary()))

    def segment(self, normalized: pa.Array) -> pa.ListArray:
        """Segment normalised texts. If no piece crosses a word boundary, each word is segmented once and cached."""
        texts = Texts.of(normalized)
        marker = SPACE.encode()
        spaces = (
            np.flatnonzero(texts.data == marker[0])
            if self.lattice.splits_words
            else np.zeros(0, np.int64)
        )
        spaces = spaces[
            (texts.data[spaces + 1] == marker[1])
            & (texts.data[spaces + 2] == marker[2])
        ]
        return to_list_array(
            *self._cache.encode(
                texts, spaces[np.diff(spaces, prepend=spaces[:1]) != len(marker)]
            )
        )

    def split(self, texts: pa.Array, chunk_chars: int) -> pa.ListArray:
        """Split each normalised text into chunks with context on both sides. The last chunk includes the remainder."""
        overlap = self.lattice.longest
        chunk_size = max(chunk_chars, overlap)

        def split_text(text: str) -> list[tuple[str, str, str]]:
            bounds = (
                [
                    0,
                    *range(chunk_size, len(text) - chunk_size + 1, chunk_size),
                    len(text),
                ]
                if text
                else []
            )
            return [
                (text[max(a - overlap, 0) : a], text[a:b], text[b : b + overlap])
                for a, b in pairwise(bounds)
            ]

        return pa.array(
            [split_text(text.decode()) for text in self._normalized(texts)],
            _CHUNKS_TYPE,
        )

    def decode(self, column: pa.ListArray) -> pa.StringArray:
        unk_id = self._processor.unk_id()

        def decode_row(row: pa.ListScalar) -> str:
            ids = (
                row.values.fill_null(unk_id).to_numpy()
                if row.values.null_count
                else row.values.to_numpy()
            )
            ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, unk_id)
            ids = ids[~self._is_silent[ids]]
            if not len(ids):
                return ""
            text_bytes = self._surfaces.take(ids).buffers()[2]
            return str(
                text_bytes[int(self._has_added_space[ids[0]]) :], "utf-8", "replace"
            )

        return pa.array(
            [decode_row(row) if row.is_valid else None for row in column], pa.string()
        )

    def _normalized(self, texts: pa.Array) -> list[bytes]:
        return [
            self._processor.normalize(text or b"")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
