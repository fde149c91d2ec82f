"""Helpers for running vectorised code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from coppice.llm.arrays import slice_by_bytes, run_bounds

T = TypeVar("T")


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    max_bytes: int = 2**20,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to batches of about ``max_bytes``, never splitting a text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_bytes(texts, max_bytes)]
        )

    return arrow_udf(apply_in_batches, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``max_bytes`` of text, never splitting a key group."""
    buffered = []
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], max_bytes):
            chunk = batch[rows]
            last_group_start = int(run_bounds(chunk[key].to_numpy())[-2])
            if last_group_start or (
                buffered and buffered[-1][key][-1] != chunk[key][0]
            ):
                yield pa.Table.from_batches([*buffered, chunk[:last_group_start]])
                buffered = []
            buffered.append(chunk[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


class WorkerSingleton(Generic[T]):
    """An object built lazily from a broadcast definition, once per Python worker, and cached across the job's tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], T], definition: bytes
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["definition"])
        return cache["built"]
