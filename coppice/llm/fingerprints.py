"""Locality-sensitive digests of whole documents using quartile buckets, based on Oliver, Cheng and Chen (2013).

Byte triplets from a five-byte sliding window are hashed into 128 buckets, and each bucket count is quantized to its
quartile. An edit moves few buckets to another quartile, so similar texts have similar digests. The digests are
specific to this library and cannot be compared with those of other tools.

A digest is 70 hexadecimal digits: a checksum byte, a length class, the quartile ratios Q1/Q3 and Q2/Q3 (one digit
each), and two bits per bucket.
"""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    conv,
    greatest,
    isnotnull,
    least,
    lit,
    shiftright,
    substring,
    when,
)

from coppice.llm.arrays import (
    Texts,
    expand_ranges,
    parent_indices,
    row_indices_at,
    translate,
)
from coppice.llm.tasks import batched_text_udf

# Digests this far apart are unrelated, so larger distances carry no extra information.
MAX_DISTANCE = 300

_BUCKETS = 128
_WINDOW_SIZE = 5
_LENGTH_CLASS_RATIO = 1.25
_HEADER_STEP_COST = 12
_COUNT_BATCH_SIZE = 2**15

# Lags that combine a window's last byte with each pair of the four before it, so each triplet is counted once.
TRIPLETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))

# Permutation table for Pearson hashing: all byte values, sorted by their SHA-256.
PERMUTATION = bytes(
    sorted(range(256), key=lambda byte: hashlib.sha256(bytes([byte])).digest())
)


def fingerprint(text: Column | str) -> Column:
    """Compute the digest of a whole text's UTF-8 bytes. Equal texts have equal digests, and null is treated as empty.

    Every text gets a digest, but below about 50 bytes most buckets are empty, so any two such texts look fairly similar.
    """
    return batched_text_udf(digests, "string")(text)


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the distance between digests: 0 only if equal, capped at ``MAX_DISTANCE``, and null if either is null.

    Each bucket costs the difference between its two quartile codes, doubled for opposite extremes. Length classes and
    ratios cost 1 for the first step and 12 for each additional step.
    """

    def parse_fields(first_digit: int, n_digits: int) -> list[Column]:
        return [
            conv(substring(digest, first_digit, n_digits), 16, 10).cast("long")
            for digest in (left, right)
        ]

    def field_distance(first_digit: int, n_digits: int) -> Column:
        left_value, right_value = parse_fields(first_digit, n_digits)
        return F.abs(left_value - right_value)

    def to_bitmasks(codes: Column) -> list[Column]:
        """Return a bitmask for each of the three quartiles, marking the buckets that exceed it."""
        high, low = (
            shiftright(codes, shift).bitwiseAND(0x55555555) for shift in (1, 0)
        )
        return [high.bitwiseOR(low), high, high.bitwiseAND(low)]

    distance = (field_distance(1, 2) > 0).cast("long")
    for steps in (field_distance(3, 2), field_distance(5, 1), field_distance(6, 1)):
        distance += greatest(steps, 1 + _HEADER_STEP_COST * (steps - 1))
    for first_digit in range(7, 7 + _BUCKETS // 2, 8):
        lower, middle, upper = (
            a.bitwiseXOR(b)
            for a, b in zip(*map(to_bitmasks, parse_fields(first_digit, 8)))
        )
        opposite = lower.bitwiseAND(upper)
        distance += (
            bit_count(lower)
            + bit_count(middle)
            + bit_count(upper)
            + 3 * bit_count(opposite)
        )
    return when(isnotnull(left) & isnotnull(right), least(distance, lit(MAX_DISTANCE)))


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Rescale :func:`digest_distance` to a similarity score, from 1 for equal digests to 0 for unrelated ones."""
    return 1 - digest_distance(left, right) / MAX_DISTANCE


def digests(column: pa.Array) -> pa.StringArray:
    texts = Texts.of(column)
    counts = bucket_counts(texts)
    quartiles = np.sort(counts)[
        :, [_BUCKETS // 4 - 1, _BUCKETS // 2 - 1, 3 * _BUCKETS // 4 - 1]
    ]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    ratios = np.minimum(16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1), 15)
    fields = [
        [
            zlib.crc32(texts.data[start:stop]) % 256
            for start, stop in zip(texts.offsets, texts.offsets[1:])
        ],
        np.log1p(np.diff(texts.offsets)) // np.log(_LENGTH_CLASS_RATIO),
        ratios @ [16, 1],
        codes.reshape(len(codes), _BUCKETS // 4, 4) @ [64, 16, 4, 1],
    ]
    return pa.array(
        [digest.tobytes().hex() for digest in np.column_stack(fields).astype(np.uint8)],
        pa.string(),
    )


def bucket_counts(texts: Texts) -> np.ndarray:
    """Count the triplets that hash to each bucket, per text."""
    data, offsets = texts
    counts = np.zeros((len(offsets) - 1, 256), np.int64)
    for start in range(_WINDOW_SIZE - 1, len(data), _COUNT_BATCH_SIZE):
        stop = min(start + _COUNT_BATCH_SIZE, len(data))
        first_row, last_row = row_indices_at(offsets, [start, stop - 1])
        bounds = offsets[first_row : last_row + 2]
        n_bins = 256 * (last_row + 1 - first_row)
        bin_offsets = 256 * parent_indices(bounds.clip(start, stop))
        # Windows that overlap the previous text are counted in an extra row, which is discarded.
        bin_offsets[
            expand_ranges(
                np.maximum(bounds[:-1], start),
                np.minimum(bounds[:-1] + _WINDOW_SIZE - 1, stop),
            )
            - start
        ] = n_bins
        for salt, lags in enumerate(TRIPLETS):
            hashes = np.uint8(PERMUTATION[salt])
            for lag in (0, *lags):
                hashes = translate(hashes ^ data[start - lag : stop - lag], PERMUTATION)
            counts[first_row : last_row + 1] += np.bincount(
                bin_offsets + hashes, minlength=n_bins
            )[:n_bins].reshape(-1, 256)
    return counts[:, :_BUCKETS] + counts[:, _BUCKETS:]
