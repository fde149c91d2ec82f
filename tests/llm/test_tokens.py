import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc

from coppice.llm.arrays import to_list_array
from coppice.llm.packing import Piece, pack_pool

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *" \t\n\r\x00\x1f\x85\xa0 ᠎  　́'sA1.éΣİ語𝔘",
    " ",
    " ",
    "'ll",
    "<|endoftext|>",
]


def test_packing_fills_gaps_from_shorter_tiers_then_splits_shortest_piece():
    assert list(pack_pool([16 + 10, 5, 3, 3, 2, 2], tiers=(4, 8, 16))) == [
        (16, [Piece(16, 0, 0)]),
        (16, [Piece(10, 0, 16), Piece(5, 1, 0), Piece(1, 4, 0)]),
        (4, [Piece(3, 3, 0), Piece(1, 4, 1)]),
        (4, [Piece(3, 2, 0), Piece(1, 5, 0)]),
        (16, [Piece(1, 5, 1)]),
    ]


@given(st.lists(st.integers(1, 70), max_size=60))
def test_packing_includes_every_token_once_and_pads_only_last_sequence(lengths):
    sequences = list(pack_pool(lengths, tiers=(4, 16, 32)))
    packed_tokens = [
        (p.document, p.start + i)
        for _, pieces in sequences
        for p in pieces
        for i in range(p.length)
    ]
    assert sorted(packed_tokens) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    padding = [
        window - sum(piece.length for piece in pieces) for window, pieces in sequences
    ]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0
