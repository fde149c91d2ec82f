import random
import struct
from functools import reduce
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from sentencepiece import SentencePieceProcessor

from coppice.llm.lattice import best_states, max_plus
from coppice.llm.sentence_pieces import SentencePieceTokenizer
from tests.llm.corpus import make_documents_df

FRAGMENTS = [
    *"aaeinrst  \n\t\x00.=-▁é語𝔘",
    "    ",
    "the",
    "tion",
    "====",
    "<s>",
    "<0x41>",
]


def make_unigram_model(scores):
    """Serialize a SentencePiece unigram model containing ``<unk>`` followed by the given pieces."""

    def serialize_piece(text, score, piece_type):
        payload = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(payload)]) + payload

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def test_max_plus_scan_finds_best_path_for_any_chunk_count():
    rng = np.random.default_rng(0)
    for n_chunks in range(1, 9):
        sizes = rng.integers(1, 4, n_chunks + 1)
        matrices = [
            rng.integers(-9, 0, shape).astype(float) for shape in zip(sizes, sizes[1:])
        ]
        path_scores = {
            path: sum(
                matrix[transition]
                for matrix, transition in zip(matrices, zip(path, path[1:]))
            )
            for path in product(*map(range, sizes))
        }
        assert (
            path_scores[tuple(best_states(matrices))]
            == max(path_scores.values())
            == reduce(max_plus, matrices).max()
        )


def test_first_unigram_token_can_depend_on_last_chunk(spark, tmp_path):
    rng = random.Random(1)
    scores = {
        "".join(letters): -3 * rng.random() - n
        for n in (1, 2, 3)
        for letters in product("xy", repeat=n)
    }
    scores |= {"▁": -1.0, "▁a": -1.5, "a": -30.0, "aa": -1.0, "b": -1.0, "y▁x": -0.5}
    (tmp_path / "unigram.model").write_bytes(make_unigram_model(scores))
    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    texts = [
        "a" * 100 + "b",
        "a" * 101 + "b",
        *("".join(rng.choices("xxyy ", k=200)) for _ in range(10)),
        " " * 99,
    ]
    tokenizer = SentencePieceTokenizer(spark, str(tmp_path / "unigram.model"))
    encoded_df = tokenizer.encode(
        make_documents_df(spark, list(enumerate(texts))), giant_chars=0, chunk_chars=7
    )
    actual = [row.ids for row in sorted(encoded_df.collect())]
    assert [reference.id_to_piece(ids[0]) for ids in actual[:2]] == ["▁", "▁a"]
    for ids, expected in zip(actual, reference.encode(texts), strict=True):
        assert reference.decode(ids) == reference.decode(expected)
        assert sum(map(reference.get_score, ids)) == pytest.approx(
            sum(map(reference.get_score, expected)), abs=0.01
        )
