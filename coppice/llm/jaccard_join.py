"""Exact self-join of documents on the Jaccard similarity of their word shingles, using T-occurrence search.

1. Count shingles across the corpus and apply prefix filtering. Sufficiently similar sets share one of their rarest few
   shingles (their prefix), so a document whose prefix occurs nowhere else is pruned.
2. Deduplicate identical sets, regardless of the number of copies.
3. Assign each set to the cell of each of its prefix shingles, keyed by the first set containing that shingle. Similar
   sets therefore share a cell, and a cluster of near-duplicates spans few cells.
4. Split each cell into partitions of bounded size. Each task indexes one partition and uses DivideSkip to find the
   sets that meet a query's minimum overlap.

Shingles are compared by 64-bit hashes.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from coppice.llm.arrays import (
    Texts,
    distinct,
    hash_ranges,
    hash_windows,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    split_words,
)
from coppice.llm.blocks import BLOCK_BYTES, Blocks, DuplicateKeyStats
from coppice.llm.components import connected_components
from coppice.llm.divide_skip import InvertedIndex
from coppice.llm.frames import skew_safe_join, materialize, unwrap_struct
from coppice.workspace import checkpoint

SETS_PER_PARTITION = 256
_SHINGLES_PER_PARTITION = 2**19

_PROFILES_SCHEMA = "doc_id long, n_shingles long, n_shared long, digest binary, prefix array<long>, text binary"
_GROUPS_SCHEMA = "key long, set_id long, root_key long, root_id long, cell long, n_shingles long, is_stray boolean"
_EDGES_SCHEMA = (
    "key long, other_key long, set_id long, other_id long, overlap long, n_union long"
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are separated by ASCII whitespace, and A to Z are lowercased. A text with fewer words forms a single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"a shingle needs a word, and a threshold must be above 0 and at most 1: {self}"
            )

    @property
    def share(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(str(self.threshold))

    def sets(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        texts = texts.lower()
        padding = self.shingle_words - 1
        words = split_words(texts)
        n_words = np.diff(words.offsets)
        offsets = lengths_to_offsets(n_words + padding)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        word_indices = np.arange(len(words.starts)) + padding * parent_indices(
            words.offsets
        )
        padded_hashes[word_indices] = hash_ranges(texts.data, words.starts, words.stops)
        shingles = hash_windows(padded_hashes, self.shingle_words)
        counts = np.maximum(n_words - padding, n_words > 0)
        return [
            distinct(shingles[start : start + count])
            for start, count in zip(offsets.tolist(), counts.tolist())
        ]


class JaccardJoin:
    """Similarity self-join of a document table. The constructor runs steps 1 to 3 and materializes their results.

    Text that is null or has no words yields an empty set and never matches. Rows with a null id never match either.
    Rows that share an id are treated as separate documents. Texts are compared in full regardless of length, and empty
    input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilaritySettings = SimilaritySettings(),
        block_bytes: int = BLOCK_BYTES,
        sets_per_partition: int = SETS_PER_PARTITION,
    ):
        self._similarity = similarity
        self._n_parts = ceil(
            greatest(
                F.count("*") / sets_per_partition,
                F.sum("n_shingles") / _SHINGLES_PER_PARTITION,
            )
        )
        self._profiles = materialize(
            _profile_documents(Blocks(docs, block_bytes), similarity)
        )
        set_aggs = [
            first(name).alias(name)
            for name in ("n_shingles", "n_shared", "prefix", "text")
        ]
        self._candidates = self._profiles.filter(isnotnull("digest"))
        sets_df = self._candidates.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), *set_aggs
        )
        self._sets = materialize(
            sets_df.withColumn("key", monotonically_increasing_id())
        )
        self._members = self._deal_into_cells()

    def components(self) -> DataFrame:
        """Return the input rows without text, adding ``n_shingles`` and ``component_id`` (the smallest connected id).

        Pairs that are already connected are skipped, so the cost of a large near-duplicate cluster is linear in its
        size. Each partition of a cell is searched together with the cell's most representative set (``leader``), and
        only sets that do not connect to it (``is_stray``) are compared against the other partitions.
        """
        members_df, key = self._members, col("key")
        partition_ids = when(
            key == col("leader"), _index_sequence("n_parts")
        ).otherwise(array("part"))
        tiles_df = members_df.select(
            "cell",
            key,
            explode(partition_ids).alias("part"),
            when(col("n_parts") > 1, col("leader")).alias("leader"),
        )
        tiles_df = tiles_df.withColumns(
            {"batch": lit(0), "asks": lit(True), "indexed": lit(True)}
        )
        groups_df = checkpoint(
            self._search(tiles_df, _find_local_components, _GROUPS_SCHEMA)
        )
        unconnected_df = groups_df.filter("is_stray")
        if not unconnected_df.isEmpty():
            groups_df = groups_df.unionByName(
                self._search(
                    self._against_all_parts(unconnected_df),
                    _find_local_components,
                    _GROUPS_SCHEMA,
                )
            )

        node = struct("set_id", "key")
        root = struct(col("root_id").alias("set_id"), col("root_key").alias("key"))
        roots_df = connected_components(
            groups_df.select(node.alias("a"), root.alias("b"))
        )
        sets_df = self._sets.select("digest", node.alias("node")).join(
            roots_df, "node", "left"
        )
        labels_df = sets_df.select(
            "digest", coalesce("root", "node")["set_id"].alias("label")
        )
        return self._per_document(labels_df, "component_id")

    def links(self) -> DataFrame:
        """Return every matching pair of distinct sets as ``set_id``, ``other_id``, ``overlap`` and ``similarity``.

        A set is identified by its smallest document id (see :meth:`membership`). Output is quadratic in the size of a
        near-duplicate cluster, so prefer :meth:`components` when only the clusters are needed.
        """
        edges_df = self._search(
            self._against_all_parts(self._members), _find_edges, _EDGES_SCHEMA
        ).distinct()
        return edges_df.select(
            least("set_id", "other_id").alias("set_id"),
            greatest("set_id", "other_id").alias("other_id"),
            "overlap",
            (col("overlap") / col("n_union")).alias("similarity"),
        )

    def membership(self) -> DataFrame:
        """Return the input rows without text, adding ``n_shingles`` and ``set_id`` (the smallest id with the same set)."""
        return self._per_document(
            self._sets.select("digest", col("set_id").alias("label")), "set_id"
        )

    def _deal_into_cells(self) -> DataFrame:
        unique_fraction = (
            (1 - col("n_shared") / col("n_shingles")).cast("float").alias("own_share")
        )
        postings_df = self._sets.select(
            "key", "n_shingles", unique_fraction, explode("prefix").alias("shingle")
        )
        shingle_cells_df = postings_df.groupBy("shingle").agg(
            F.min("key").alias("cell"), F.count("*").alias("n_sets")
        )
        shingle_cells_df = checkpoint(
            shingle_cells_df.filter(col("n_sets") > 1).drop("n_sets")
        )
        members_df = checkpoint(
            skew_safe_join(postings_df, shingle_cells_df, "shingle")
            .drop("shingle")
            .distinct()
        )
        leader_key = min_by("key", "own_share")
        cells_df = members_df.groupBy("cell").agg(
            self._n_parts.alias("n_parts"), leader_key.alias("leader")
        )
        split_cells_df = checkpoint(cells_df.filter(col("n_parts") > 1))
        members_df = skew_safe_join(members_df, split_cells_df, "cell", "left").fillna(
            {"n_parts": 1}
        )
        return members_df.withColumn("part", pmod(xxhash64("key"), "n_parts"))

    def _against_all_parts(self, queries_df: DataFrame) -> DataFrame:
        """Build tiles that pair each bounded batch of a cell's queries with every partition of that cell."""
        queries_df = queries_df.select("cell", "key", "n_shingles")
        batch_counts_df = checkpoint(
            queries_df.groupBy("cell").agg(self._n_parts.alias("n_batches"))
        )
        members_df = skew_safe_join(self._members, batch_counts_df, "cell")
        probe_df = members_df.join(queries_df, ["cell", "key"], "left_semi").select(
            "cell",
            "key",
            explode(_index_sequence("n_parts")).alias("part"),
            pmod(xxhash64("key"), "n_batches").alias("batch"),
            lit(True).alias("asks"),
        )
        indexed_df = members_df.select(
            "cell", "key", "part", explode(_index_sequence("n_batches")).alias("batch")
        )
        tiles_df = probe_df.unionByName(indexed_df.withColumn("asks", lit(False)))
        return tiles_df.withColumns(
            {"indexed": ~col("asks"), "leader": lit(None).cast("long")}
        )

    def _search(
        self,
        tiles_df: DataFrame,
        search_fn: Callable[[pa.Table, SimilaritySettings], pa.Table],
        schema: str,
    ) -> DataFrame:
        similarity = self._similarity

        def search_tile(tile: pa.Table) -> pa.Table:
            return search_fn(
                tile.sort_by([("n_shingles", "ascending"), ("key", "ascending")]),
                similarity,
            )

        joined_df = tiles_df.join(
            self._sets.select("key", "set_id", "n_shingles", "n_shared", "text"), "key"
        )
        return joined_df.groupBy("cell", "part", "batch").applyInArrow(
            search_tile, schema
        )

    def _per_document(self, labels_df: DataFrame, output_col: str) -> DataFrame:
        """Assign each row the ``label`` of its set, or its own id if it has no match."""
        labelled_df = skew_safe_join(self._candidates, checkpoint(labels_df), "digest")
        unmatched_df = self._profiles.filter(isnull("digest")).withColumn(
            "label", col("doc_id")
        )
        return unwrap_struct(
            labelled_df.unionByName(unmatched_df),
            "others",
            n_shingles=col("n_shingles"),
            **{output_col: col("label")},
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Otherwise, all rows with a null id or no words are retained.
    """
    dedup_key = struct("doc_id", xxhash64("text")).alias("identity")
    components_df = JaccardJoin(
        docs.select("doc_id", "text", dedup_key), similarity
    ).components()
    tombstones_df = components_df.filter(col("doc_id") != col("component_id")).select(
        "identity"
    )
    # Each near-duplicate gets a tombstone (null row) that sorts first, so one shuffle drops near and exact duplicates.
    combined_df = docs.select(dedup_key, struct("*").alias("row")).unionByName(
        tombstones_df, allowMissingColumns=True
    )
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(isnotnull("row"))
    )
    return (
        combined_df.withColumn("place", row_number)
        .filter((col("place") == 1) & isnotnull("row"))
        .select("row.*")
    )


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _profile_documents(blocks: Blocks, similarity: SimilaritySettings) -> DataFrame:
    """Return each document's set size and, for match candidates, the set digest, shared prefix and text."""

    def extract_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        shingles = np.concatenate(similarity.sets(texts))
        return shingles, np.zeros(len(shingles), np.uint16)

    def profile_block(
        _: int, documents: pa.Table, key_stats: DuplicateKeyStats
    ) -> pa.Table:
        sets = similarity.sets(Texts.of(documents["text"]))
        threshold = similarity.share
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        frequencies = np.ones(offsets[-1], np.int64)
        shared_indices, counts, _ = key_stats.look_up(np.concatenate(sets))
        frequencies[shared_indices] = counts
        shared_counts = np.diff(np.searchsorted(shared_indices, offsets))

        prefixes, digests = [], []
        for shingles, start, n_shared, doc_id in zip(
            sets, offsets, shared_counts.tolist(), documents["doc_id"].to_pylist()
        ):
            size = len(shingles)
            min_overlap = math.ceil(threshold * len(shingles))
            if doc_id is None or not 0 < min_overlap <= n_shared:
                prefixes.append(shingles[:0])
                digests.append(None)
            else:
                frequency_order = np.argsort(
                    frequencies[start : start + size], kind="stable"
                )
                prefixes.append(
                    shingles[frequency_order[size - n_shared : size - min_overlap + 1]]
                )
                digests.append(xxhash.xxh3_128_digest(shingles))
        digests = pa.array(digests, pa.binary())
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_shingles": np.diff(offsets),
                "n_shared": shared_counts,
                "digest": digests,
                "prefix": to_list_array(
                    np.concatenate(prefixes).view(np.int64),
                    lengths_to_offsets([len(prefix) for prefix in prefixes]),
                ),
                "text": pc.if_else(digests.is_valid(), documents["text"], None),
                "others": documents["others"],
            }
        )

    return blocks.tally(
        extract_keys,
        profile_block,
        StructType.fromDDL(_PROFILES_SCHEMA).add("others", blocks.others_type),
    )


def _similar_pairs(
    tile: pa.Table,
    similarity: SimilaritySettings,
    should_compare: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, int, int]]:
    """Yield (query row, indexed row, overlap) for each matching pair in a tile, which must be sorted by set size.

    ``should_compare`` returns a mask of the given indexed rows that a query still needs to be compared with. A query
    that is itself indexed is only compared with the rows before it.
    """
    sets = similarity.sets(Texts.of(tile["text"]))
    threshold = similarity.share
    min_overlap_ratio = threshold / (1 + threshold)
    is_indexed = tile["indexed"].to_numpy()
    shared_counts = tile["n_shared"].to_pylist()
    indexed_rows = np.flatnonzero(is_indexed)
    index = InvertedIndex([sets[row] for row in indexed_rows])
    sizes = [len(sets[row]) for row in indexed_rows]

    def find_matches(query: int) -> Iterator[tuple[int, int, int]]:
        def find_next_candidate(position: int) -> int:
            return position + int(
                np.append(should_compare(query, indexed_rows[position:]), True).argmax()
            )

        # Larger candidates need a larger overlap, which cannot exceed the number of query shingles that occur elsewhere.
        query_size = len(sets[query])
        start = find_next_candidate(
            bisect_left(sizes, math.ceil(threshold * query_size))
        )
        stop = bisect_right(
            sizes, math.floor(shared_counts[query] / min_overlap_ratio) - query_size
        )
        stop = (
            min(stop, int(np.searchsorted(indexed_rows, query)))
            if is_indexed[query]
            else stop
        )
        if start < stop:
            min_overlap = math.ceil(min_overlap_ratio * (query_size + sizes[start]))
            for position, overlap in index.search(
                sets[query], min_overlap, range(start, stop), find_next_candidate
            ):
                if overlap >= min_overlap_ratio * (query_size + sizes[position]):
                    yield query, int(indexed_rows[position]), overlap

    for row in np.flatnonzero(tile["asks"].to_numpy()).tolist():
        yield from find_matches(row)


def _find_local_components(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Label each set with the smallest (set id, key) in its connected component within the tile."""
    keys = tile["key"].to_numpy()
    set_ids = tile["set_id"].to_numpy()
    id_order = np.lexsort((keys, set_ids))
    _, first_rank, inverse_indices = np.unique(
        keys[id_order], return_index=True, return_inverse=True
    )
    labels = first_rank[inverse_indices][np.argsort(id_order)]
    for query, match_row, _ in _similar_pairs(
        tile, similarity, lambda query, rows: labels[rows] != labels[query]
    ):
        min_label, max_label = sorted(labels[[query, match_row]])
        labels[labels == max_label] = min_label

    leader_labels = labels[keys == tile["leader"][0].as_py()]
    return pa.table(
        {
            "key": keys,
            "set_id": set_ids,
            "root_key": keys[id_order[labels]],
            "root_id": set_ids[id_order[labels]],
            "cell": tile["cell"],
            "n_shingles": tile["n_shingles"],
            "is_stray": (labels[:, None] != leader_labels).any(axis=1),
        }
    )


def _find_edges(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    keys, set_ids, sizes = (
        tile[name].to_numpy() for name in ("key", "set_id", "n_shingles")
    )
    pairs = list(
        _similar_pairs(tile, similarity, lambda query, rows: keys[rows] < keys[query])
    )
    queries, matches, overlaps = np.array(pairs, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "key": keys[queries],
            "other_key": keys[matches],
            "set_id": set_ids[queries],
            "other_id": set_ids[matches],
            "overlap": overlaps,
            "n_union": sizes[queries] + sizes[matches] - overlaps,
        }
    )
