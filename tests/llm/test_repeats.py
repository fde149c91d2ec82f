import random
import re
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm.anchor_dedup import BlockMatcher, remove_repeated_words
from coppice.llm.blocks import Blocks
from coppice.llm.repeats import route_passages
from coppice.llm.suffix_dedup import (
    build_lcp_array,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_text,
    make_documents_with_duplicates,
)

# Use low block and route limits so that a small corpus spans many blocks and its frequent passages are salted.
SMALL_SIZE_LIMITS = {"block_bytes": 5000, "route_occurrences": 3}


def as_bytes(text):
    return (text or "").encode()


def as_words(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_removed_units(rows, tokenize, window):
    """Yield each row's document ID, units (bytes or words) and removal mask, computed by brute force."""
    rows = [
        (doc_id, float("inf") if doc_id is None else doc_id, tokenize(text))
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, units in sorted(rows, key=lambda row: row[1]):
        for start in range(len(units) - window + 1):
            first_seen_rank.setdefault(units[start : start + window], rank)
    for doc_id, rank, units in rows:
        removed = np.zeros(len(units), bool)
        for start in range(len(units) - window + 1):
            if first_seen_rank[units[start : start + window]] < rank:
                removed[start : start + window] = True
        yield doc_id, units, removed


def assert_byte_dedup_matches_reference(spark, rows, window, **sizes):
    expected = [
        (
            doc_id,
            len(units),
            removed.sum(),
            (np.diff(removed * 1, prepend=0) == 1).sum(),
            bytes(compress(units, ~removed)),
        )
        for doc_id, units, removed in reference_removed_units(rows, as_bytes, window)
    ]
    result_df = remove_repeated_bytes(make_documents_df(spark, rows), window, **sizes)
    assert to_multiset(
        result_df.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    ) == to_multiset(expected)


def assert_word_dedup_matches_reference(spark, rows, window, **sizes):
    expected = [
        (doc_id, len(units), removed.sum(), " ".join(compress(units, ~removed)))
        for doc_id, units, removed in reference_removed_units(rows, as_words, window)
    ]
    result_df = remove_repeated_words(make_documents_df(spark, rows), window, **sizes)
    assert to_multiset(
        result_df.select("doc_id", "n_words", "n_removed", "text").collect()
    ) == to_multiset(expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=80),
    st.integers(1, 20),
)
def test_lcp_array_matches_reference_up_to_limit(symbols, limit):
    data = np.array(symbols, np.uint8)
    suffix_array = build_suffix_array(data, limit)
    prefixes = [
        (symbols * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        next((i for i in range(limit) if a[i] != b[i]), limit)
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == [0, *expected]


@pytest.mark.parametrize("sizes", [{}, SMALL_SIZE_LIMITS])
def test_dedup_matches_reference_on_duplicates_and_edge_cases(spark, sizes):
    rows = make_documents_with_duplicates(1) + EDGE_CASE_ROWS
    assert_byte_dedup_matches_reference(spark, rows, 50, **sizes)
    assert_word_dedup_matches_reference(spark, rows, 13, **sizes)


@pytest.mark.parametrize("window", [2, 10, 13])
def test_dedup_finds_repeats_at_any_offset_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, random_text(rng, rng.randrange(60), vocabulary=2))
        for doc_id in range(80)
    ]
    assert_byte_dedup_matches_reference(
        spark, rows, 3 * window - 1, **SMALL_SIZE_LIMITS
    )
    assert_word_dedup_matches_reference(spark, rows, window, **SMALL_SIZE_LIMITS)


def test_match_requires_full_window_within_one_document(spark):
    chars = "".join(map(chr, range(48, 123)))
    rows = [
        (1, chars[:30]),
        (2, chars[30:]),
        (3, chars),
        (4, chars[:49]),
        (5, chars[5:55]),
    ]
    result_df = remove_repeated_bytes(make_documents_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert dict(result_df.collect()) == {1: 0, 2: 0, 3: 0, 4: 0, 5: 50}


def test_dedup_matches_reference_on_long_and_periodic_texts(spark):
    long_text = random_text(random.Random(2), 40_000)
    rows = [
        (1, long_text),
        (2, "x " + long_text[100_000:]),
        (3, "a " * 60_000),
        (4, "b " + "a " * 50_000),
        (5, "z" * 100_000),
    ]
    assert_byte_dedup_matches_reference(spark, rows, 50)
    assert_word_dedup_matches_reference(spark, rows, 13)


@pytest.mark.parametrize(
    "remove, units_of",
    [(remove_repeated_bytes, as_bytes), (remove_repeated_words, as_words)],
)
def test_repeat_spans_match_source_and_cover_removed_units(spark, remove, units_of):
    passage = random_text(random.Random(3), 3000)
    rows = make_documents_with_duplicates(4) + [
        (500, f"before {passage} after"),
        (501, f"some other start, {passage}\tthe end"),
    ]
    units_by_id = {doc_id: units_of(text) for doc_id, text in rows}
    result = {
        row.doc_id: row
        for row in remove(make_documents_df(spark, rows), **SMALL_SIZE_LIMITS).collect()
    }
    for doc_id, row in result.items():
        for start, length, source_id, source_start in row.repeats:
            assert source_id < doc_id
            assert (
                units_by_id[doc_id][start : start + length]
                == units_by_id[source_id][source_start : source_start + length]
            )
        assert (
            len({start + i for start, length, *_ in row.repeats for i in range(length)})
            == row.n_removed
        )
    (maximal_repeat,) = result[501].repeats
    assert (maximal_repeat.source_id, maximal_repeat.length) == (
        500,
        len(units_of(f" {passage}")),
    )


def test_routing_emits_repeated_windows_once_and_skips_short_phrases(spark):
    rng = random.Random(5)
    passage = random_text(rng, 100)
    phrase = random_text(rng, 7)
    rows = [(offset, f"{random_text(rng, offset)} {passage}") for offset in range(7)]
    rows += [
        (10, f"{phrase} {random_text(rng, 30)}"),
        (11, f"{random_text(rng, 30)} {phrase} {random_text(rng, 30)} {passage}"),
    ]
    passages = route_passages(
        Blocks(make_documents_df(spark, rows)), BlockMatcher(13)
    ).collect()
    window_counts = to_multiset(
        (row.doc_id, row.start + k)
        for row in passages
        for k in range(len(row.text.split()) - 12)
    )
    assert max(window_counts.values()) == 1
    assert all(
        (offset, offset + k) in window_counts for offset in range(7) for k in range(88)
    )
    assert not any((11, start) in window_counts for start in range(50))


def test_removed_spans_can_extend_to_character_boundaries(spark):
    shared = "-" * 60
    docs_df = make_documents_df(spark, [(1, f"ĩ{shared}ä"), (2, f"aé{shared}öz")])
    assert (
        remove_repeated_bytes(docs_df).filter("doc_id = 2").first().kept
        == b"a\xc3\xb6z"
    )
    assert (
        remove_repeated_bytes(docs_df, whole_characters=True)
        .filter("doc_id = 2")
        .first()
        .kept
        == b"az"
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_conflicting_columns(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
    result_df = remove(
        make_documents_df(
            spark, [(1, None)], clashing=["block", "others", "n_removed", "a.b"]
        )
    )
    (row,) = result_df.collect()
    assert (row.block, row.others, row["a.b"], row.n_removed) == (
        "block",
        "others",
        "a.b",
        0,
    )
    assert len(set(result_df.columns)) == len(result_df.columns)


def test_texts_are_shuffled_once(spark, small_dir):
    result_df = remove_repeated_bytes(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
