import random

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from coppice.llm.arrays import Texts
from coppice.llm.fingerprints import (
    MAX_DISTANCE,
    PERMUTATION,
    TRIPLETS,
    bucket_counts,
    digest_distance,
    digests,
    fingerprint,
    digest_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_documents_df,
    random_text,
)

PAIR_SCHEMA = "one string, other string"


def reference_bucket_counts(data):
    counts = [0] * 128
    for end in range(4, len(data)):
        for salt, offsets in enumerate(TRIPLETS):
            hashed = PERMUTATION[salt]
            for offset in (0, *offsets):
                hashed = PERMUTATION[hashed ^ data[end - offset]]
            counts[hashed % 128] += 1
    return counts


def bucket_codes(digest):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest[6:])
        for shift in (6, 4, 2, 0)
    ]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=12))
@example([b"ab" * 16_385, b"", b"xyz", random.Random(0).randbytes(40_000), b"12345"])
def test_bucket_counts_and_quartile_codes_match_reference(texts):
    expected = [reference_bucket_counts(text) for text in texts]
    assert bucket_counts(Texts.of(pa.array(texts))).tolist() == expected
    for digest, counts in zip(digests(pa.array(texts)).to_pylist(), expected):
        quartiles = sorted(counts)[31:96:32]
        assert bucket_codes(digest) == [
            sum(count > quartile for quartile in quartiles) for count in counts
        ]


def test_digest_distance_matches_reference(spark):
    def reference_distance(left, right):
        header_diffs = [
            abs(int(left[a:b], 16) - int(right[a:b], 16))
            for a, b in ((2, 4), (4, 5), (5, 6))
        ]
        body_distance = sum(
            (0, 1, 2, 6)[abs(a - b)]
            for a, b in zip(bucket_codes(left), bucket_codes(right))
        )
        return min(
            (left[:2] != right[:2])
            + sum(diff and 12 * diff - 11 for diff in header_diffs)
            + body_distance,
            MAX_DISTANCE,
        )

    rng = random.Random(1)
    sample_digests = digests(
        pa.array(
            [
                random_text(rng, rng.choice([0, 2, 90, 100]), vocabulary=500)
                for _ in range(60)
            ]
        )
    ).to_pylist()
    pairs = [
        (rng.choice(sample_digests), rng.choice(sample_digests)) for _ in range(300)
    ]
    actual = (
        spark.createDataFrame([*pairs, (None, sample_digests[0])], PAIR_SCHEMA)
        .select(digest_distance("one", "other"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        *(reference_distance(*pair) for pair in pairs),
        None,
    ]
    assert {0, MAX_DISTANCE} < {row[0] for row in actual}


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(2)
    text = random_text(rng, 400)
    candidates = [
        text,
        apply_random_edits(rng, text, 5),
        apply_random_edits(rng, text, 200),
        rng.randbytes(2000).hex(),
    ]
    pairs_df = spark.createDataFrame(
        [(text, candidate) for candidate in candidates], PAIR_SCHEMA
    )
    digests_df = pairs_df.select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    identical, few_edits, many_edits, unrelated = (
        row[0] for row in digests_df.select(digest_similarity("one", "other")).collect()
    )
    assert 1 == identical > few_edits > 0.9 > many_edits > 0.4 > unrelated >= 0


def test_handles_edge_case_rows_long_texts_and_empty_input(spark):
    long_text = random_text(random.Random(3), 150_000)
    rows = [*EDGE_CASE_ROWS, (1, long_text), (2, long_text[:-100_000] + "x" * 100_000)]
    actual = (
        make_documents_df(spark, rows, clashing=["fingerprint"])
        .withColumn("fingerprint", fingerprint("text"))
        .collect()
    )
    digest_by_text = {row.text: row.fingerprint for row in actual}
    assert all(
        len(row.fingerprint) == 70 and row.fingerprint == digest_by_text[row.text or ""]
        for row in actual
    )
    assert len(set(digest_by_text.values())) == len(digest_by_text) - 1
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []
