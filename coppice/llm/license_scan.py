"""Licence notice detection using a positional inverted index of rare words.

For each template, only the words that are rarest in the corpus are indexed, along with their positions. When a document
contains an indexed word, each posting votes for the template start position it implies. Positions with enough votes are
verified by aligning the template with the text: a match needs every key phrase verbatim and most of the template's IDF
weight. Nearly all words in the corpus are therefore filtered out by a single lookup.

The corpus is read twice, once to compute document frequencies and once to scan, and is never shuffled.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, explode

from coppice.llm.arrays import (
    LETTERS_AND_DIGITS,
    Texts,
    distinct,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    row_indices_at,
    run_bounds,
    split_words,
)
from coppice.llm.frames import with_struct_fields
from coppice.llm.license_templates import TEMPLATES, Template
from coppice.llm.tasks import batched_text_udf

_SCAN_SCHEMA = "struct<n_words: long, licenses: array<struct<label: string, start: long, score: double, outright: boolean>>>"
_VERIFY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ScanSettings:
    """Scan options: ``anchors`` is the number of words indexed per template, ``slack`` the word position tolerance."""

    anchors: int = 6
    slack: int = 4
    min_score: float = 0.6


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add an ``n_words`` column and a ``licenses`` column listing every match in the full text, ordered by position.

    Each match has its template's ``label`` and ``outright`` flag, a ``start`` (the zero-based word index of its first
    key phrase) and a ``score`` (the fraction of the template's IDF weight that matched). Words are runs of digits,
    case-insensitive ASCII letters and non-ASCII characters.

    Null or empty text has no words and no matches. Every row is scanned and counted regardless of its id, and empty
    input produces an empty result.
    """
    vocabulary = Vocabulary(templates)
    index = RareWordIndex(
        vocabulary, templates, compute_idf(docs, vocabulary), settings
    )
    return with_struct_fields(docs, batched_text_udf(index.scan, _SCAN_SCHEMA)("text"))


class Vocabulary:
    """A mapping from template words to integer ids. Out-of-vocabulary words get the id ``size``."""

    def __init__(self, templates: Sequence[Template]):
        self.words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )[0].unique()
        self.size = len(self.words)

    def number(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of word ids and each text's offset into it."""
        words, offsets = _tokenize(texts)
        return (
            pc.index_in(words, value_set=self.words).fill_null(self.size).to_numpy(),
            offsets,
        )


def compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each vocabulary word over all documents."""

    def get_distinct_word_ids(texts: pa.Array) -> pa.Array:
        word_ids, offsets = vocabulary.number(texts)
        in_vocab = np.flatnonzero(word_ids < vocabulary.size)
        rows, distinct_ids = np.divmod(
            distinct(row_indices_at(offsets, in_vocab) << 32 | word_ids[in_vocab]),
            2**32,
        )
        return to_list_array(
            distinct_ids, np.searchsorted(rows, np.arange(len(offsets)))
        )

    # Append the out-of-vocabulary id to every document as a sentinel, so its frequency is the total document count.
    ids_col = array_append(
        batched_text_udf(get_distinct_word_ids, "array<long>")("text"), vocabulary.size
    )
    frequencies = np.zeros(vocabulary.size + 1)
    for word_id, count in (
        docs.select(explode(ids_col).alias("number"))
        .groupBy("number")
        .count()
        .collect()
    ):
        frequencies[word_id] = count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


class _EncodedTemplate(NamedTuple):
    numbers: np.ndarray
    weights: np.ndarray
    key_phrases: list[slice]
    votes_needed: int


class RareWordIndex:
    def __init__(
        self,
        vocabulary: Vocabulary,
        templates: Sequence[Template],
        idf: np.ndarray,
        settings: ScanSettings,
    ):
        self._vocabulary = vocabulary
        self._templates = templates
        self._settings = settings
        self._wordings, postings = [], []
        for template_id, template in enumerate(templates):
            word_ids, offsets = vocabulary.number(
                pa.array(re.split(r"[\[\]]", template.text))
            )
            key_phrases = [
                slice(start, stop)
                for start, stop in zip(offsets[1::2], offsets[2::2])
                if start < stop
            ]
            if not key_phrases:
                raise ValueError(f"the template for {template.label} has no key phrase")
            anchors = np.argsort(-idf[word_ids], kind="stable")[: settings.anchors]
            postings += [
                (word_ids[position], template_id, position) for position in anchors
            ]
            self._wordings.append(
                _EncodedTemplate(
                    word_ids, idf[word_ids], key_phrases, (len(anchors) + 1) // 2
                )
            )
        anchor_ids, self._slots, self._places = (
            np.array(sorted(postings), np.int64).reshape(-1, 3).T
        )
        self._bounds = np.searchsorted(anchor_ids, np.arange(vocabulary.size + 2))

    def scan(self, texts: pa.Array) -> pa.StructArray:
        word_ids, offsets = self._vocabulary.number(texts)
        anchors = np.flatnonzero((np.diff(self._bounds) > 0)[word_ids])
        posting_starts = self._bounds[word_ids[anchors]]
        posting_ends = self._bounds[word_ids[anchors] + 1]
        postings = expand_ranges(posting_starts, posting_ends)
        hits = np.repeat(anchors, posting_ends - posting_starts)
        template_ids, origins, rows = (
            self._slots[postings],
            hits - self._places[postings],
            row_indices_at(offsets, hits),
        )

        results = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
        for template_id in distinct(template_ids):
            template = self._wordings[template_id]
            candidates = self._agreed(
                template,
                rows[template_ids == template_id],
                origins[template_ids == template_id],
            )
            for batch_start in range(0, len(candidates), _VERIFY_BATCH_SIZE):
                batch = candidates[batch_start : batch_start + _VERIFY_BATCH_SIZE]
                starts, scores = self._verify(template, word_ids, offsets, *batch.T)
                results.append((starts, scores, np.full(len(starts), template_id)))
        starts, scores, template_ids = map(np.concatenate, zip(*results))

        order = np.lexsort((-scores, template_ids, starts))
        best = order[run_bounds(starts[order], template_ids[order])[:-1]]
        matches = pa.StructArray.from_arrays(
            [
                pa.array(
                    [
                        self._templates[template_id].label
                        for template_id in template_ids[best]
                    ],
                    pa.string(),
                ),
                starts[best] - offsets[row_indices_at(offsets, starts[best])],
                scores[best],
                pa.array(
                    [
                        self._templates[template_id].outright
                        for template_id in template_ids[best]
                    ],
                    pa.bool_(),
                ),
            ],
            ["label", "start", "score", "outright"],
        )
        licenses = to_list_array(matches, np.searchsorted(starts[best], offsets))
        return pa.StructArray.from_arrays(
            [np.diff(offsets), licenses], ["n_words", "licenses"]
        )

    def _agreed(
        self, template: _EncodedTemplate, rows: np.ndarray, origins: np.ndarray
    ) -> np.ndarray:
        """Return a template's candidate (row, origin) pairs that have enough votes within ``slack`` positions."""
        keys, first_indices, votes = np.unique(
            (rows << 32) + origins, return_index=True, return_counts=True
        )
        slack = self._settings.slack
        cumsum = lengths_to_offsets(votes)
        support = (
            cumsum[np.searchsorted(keys, keys + slack, "right")]
            - cumsum[np.searchsorted(keys, keys - slack)]
        )
        return np.column_stack([rows, origins])[
            first_indices[support >= template.votes_needed]
        ]

    def _verify(
        self,
        template: _EncodedTemplate,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        rows: np.ndarray,
        origins: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidates against a template. Return each match's first key phrase position and its score."""
        shifts = np.array(
            sorted(range(-self._settings.slack, self._settings.slack + 1), key=abs)
        )
        positions = (
            origins[:, None, None] + shifts[:, None] + np.arange(len(template.numbers))
        )
        in_bounds = (positions >= offsets[rows, None, None]) & (
            positions < offsets[rows + 1, None, None]
        )
        word_hits = in_bounds & (
            word_ids.take(positions, mode="clip") == template.numbers
        )

        phrase_hits = [
            word_hits[:, :, phrase].all(axis=2) for phrase in template.key_phrases
        ]
        scores = 1 - ~word_hits.any(axis=1) @ template.weights / template.weights.sum()
        is_match = np.all([hits.any(axis=1) for hits in phrase_hits], axis=0) & (
            scores >= self._settings.min_score
        )
        starts = (
            origins
            + shifts[phrase_hits[0].argmax(axis=1)]
            + template.key_phrases[0].start
        )
        return starts[is_match], scores[is_match]


def _tokenize(column: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    texts = Texts.of(column).lower()
    words = split_words(texts, LETTERS_AND_DIGITS)
    word_bytes = texts.data[LETTERS_AND_DIGITS[texts.data]]
    return (
        Texts(word_bytes, lengths_to_offsets(words.stops - words.starts)).to_arrow(),
        words.offsets,
    )
