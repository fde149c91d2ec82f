"""Continuous scoring of connections while the tree is refitted in the background on all data received so far.

The scorer and the trainer run concurrently and communicate only through versioned tables. The scorer, a streaming
query, classifies each new message with the latest published model and appends it to ``output/messages``. The trainer
publishes a new version to ``output/model`` when that table has grown, and then sleeps. The scorer never blocks on the
trainer, and picks up the new model in its next batch. With ``spark.scheduler.mode=FAIR``, which the CLI sets, scoring
jobs also do not queue behind training jobs for cores.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from functools import lru_cache
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from coppice.datasets import ATTACK_TREE_SETTINGS, CONNECTIONS
from coppice.operators.cleaning import clean
from coppice.operators.scoring import score
from coppice.operators.shaping import report_table
from coppice.operators.training import train_on_finite
from coppice.operators.tree import Tree
from coppice.operators.volume import ensure_min_partitions
from coppice.sources.models import ModelStore
from coppice.sources.stored_table import VersionedTable
from coppice.sources.tables import read_table
from coppice.streaming.connections import read_deliveries
from coppice.streaming.runner import (
    Pace,
    add_batch,
    open_batch_table,
    deduplicate,
    start,
)
from coppice.workspace import resolve_output_folder

# Cooldown after each fit, so that a busy feed does not keep the cluster training constantly.
REFIT_SECONDS = 600.0

# How often the trainer polls for new messages.
_POLL_SECONDS = 1

_PREDICTION_SCHEMA = "message_id long, model_version int, label string, predicted_label string, confidence double"


class RefittingScorer:
    """A streaming scorer and a background trainer that share one ``output`` folder.

    Model version ``n`` is trained on the capture and the first ``n`` batches of messages, so version 0 uses only the
    capture. Versions are skipped when batches arrive faster than fits finish. No message is ever scored by a model that
    was trained on it.
    """

    def __init__(self, records: DataFrame, output: str) -> None:
        self._spark = records.sparkSession
        self._records = records
        self._output = output
        self._capture = VersionedTable(self._spark, f"{output}/capture")
        self.messages = open_batch_table(self._spark, output, "messages")
        self.models = ModelStore(self._spark, f"{output}/model", sole_writer=True)
        self._load_model = lru_cache(maxsize=1)(self.models.load)

    def start_scoring(self, deliveries: DataFrame, pace: Pace) -> StreamingQuery:
        """Score a stream of raw deliveries in the background.

        The first run stores the cleaned capture, so that refits need not parse it again, and trains version 0 on it.
        """
        self._capture.replace(clean(self._records, CONNECTIONS), version=1)
        if not self.models.versions():
            self.models.publish(self._fit(0), 0)
        messages = deduplicate(
            clean(deliveries, CONNECTIONS, keep=["message_id"]), "message_id"
        )
        return start(messages.writeStream.foreachBatch(self._score), self._output, pace)

    @contextmanager
    def running(
        self, deliveries: DataFrame, pace: Pace, refit_seconds: float = REFIT_SECONDS
    ) -> Iterator[StreamingQuery]:
        """Run the scorer and the trainer for the duration of a ``with`` block, then refit on all messages.

        A failed refit also stops the scorer and its exception is re-raised, so that the model cannot silently go stale.
        """
        query = self.start_scoring(deliveries, pace)
        stop_event = Event()

        def run_refit_loop() -> None:
            try:
                while not stop_event.wait(_POLL_SECONDS):
                    if self.refit():
                        stop_event.wait(refit_seconds)
            finally:
                query.stop()

        with ThreadPoolExecutor(1) as pool:
            trainer_future = pool.submit(run_refit_loop)
            try:
                yield query
            finally:
                stop_event.set()
                trainer_future.result()
        self.refit()

    def refit(self) -> bool:
        """Train and publish a model on all messages stored so far. Return False if the latest model is up to date."""
        n_batches = max(self.messages.versions(), default=-1) + 1
        if n_batches == self.models.versions()[-1]:
            return False
        self.models.publish(self._fit(n_batches), n_batches)
        return True

    def verdicts(self) -> DataFrame:
        """Return the prediction and model version for each message scored so far."""
        empty_df = report_table(self._spark, [], _PREDICTION_SCHEMA)
        return (
            self.messages.read().select(*empty_df.columns)
            if self.messages.versions()
            else empty_df
        )

    def _score(self, messages: DataFrame, batch_id: int) -> None:
        self._spark.sparkContext.setLocalProperty("spark.scheduler.pool", "scoring")
        version = self.models.versions()[-1]
        scored_df = score(messages, self._load_model(version)).select(
            *messages.columns,
            lit(version).alias("model_version"),
            col("predicted").alias("predicted_label"),
            "confidence",
        )
        add_batch(self.messages, scored_df, batch_id)

    def _fit(self, n_batches: int) -> Tree:
        """Train a tree on the capture and the first ``n_batches`` batches of messages.

        The feed may contain infinite values, which are excluded, and new categories, for which the bins are widened.
        """
        train_df = ensure_min_partitions(self._capture.read())
        if n_batches:
            train_df = train_df.unionByName(
                self.messages.read(version=n_batches - 1).select(*train_df.columns)
            )
        return train_on_finite(
            train_df, CONNECTIONS, replace(ATTACK_TREE_SETTINGS, widen_bins=True)
        )


def stream_refit_connection_tree(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = Pace(),
    refit_seconds: float = REFIT_SECONDS,
) -> DataFrame:
    """Score incoming connections while refitting the tree on all data so far, swapping models without downtime.

    Background refits are at least ``refit_seconds`` apart. Returns one prediction per message, with the version of the
    model that produced it.
    """
    scorer = RefittingScorer(
        read_table(spark, data_dir, "connection_records"),
        resolve_output_folder(spark, output),
    )
    with scorer.running(
        read_deliveries(spark, data_dir, pace), pace, refit_seconds
    ) as query:
        query.awaitTermination()
    return scorer.verdicts()
