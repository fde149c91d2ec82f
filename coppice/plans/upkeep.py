"""Idempotent jobs that merge a feed into a stored table. They can be interrupted and rerun on the same or a newer feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.operators.cleaning import fill_categories
from coppice.operators.vocabulary import VALUE_KEY, compare_vocabularies, count_values
from coppice.sources.stored_table import VersionedTable
from coppice.sources.tables import read_table
from coppice.workspace import resolve_output_folder


class ViewingSessionTable:
    """The viewing history in ``folder/sessions``, upserted with the latest delivery for each session.

    Each row tracks its source delivery, so merges are idempotent and independent of ordering and batching.
    Deliveries with a null ``session_id`` are written to ``folder/quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.sessions = VersionedTable(spark, f"{folder}/sessions", key=["session_id"])
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", key=["delivery_id"]
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Write the history as version 1, unless the table already exists."""
        null_delivery_cols = {
            "delivery_id": lit(None).cast("bigint"),
            "received_at": lit(None).cast("timestamp_ntz"),
        }
        self.sessions.replace(history_df.withColumns(null_delivery_cols), version=1)

    def merge(self, deliveries_df: DataFrame) -> None:
        """Upsert each session's latest delivery, replacing all its stored rows, unless a newer one is already stored."""
        has_session_id = col("session_id").isNotNull()
        self.quarantine.add(deliveries_df.filter(~has_session_id))

        ordering_key = struct(col("received_at").cast("timestamp_ntz"), "delivery_id")
        # Spark keeps only the latest delivery per session in each task before the shuffle, so skewed keys are cheap.
        latest_first = Window.partitionBy("session_id").orderBy(
            desc("received_at"), desc("delivery_id")
        )
        ranked_df = deliveries_df.filter(has_session_id).withColumn(
            "place", row_number().over(latest_first)
        )
        target_df = self.sessions.read()
        last_merged_df = target_df.filter(col("delivery_id").isNotNull()).select(
            "session_id", ordering_key.alias("merged")
        )
        updates_df = (
            ranked_df.filter(col("place") == 1)
            .join(last_merged_df, "session_id", "left")
            .filter(col("merged").isNull() | (ordering_key > col("merged")))
        )
        self.sessions.add(
            updates_df.select(
                *(col(field.name).cast(field.dataType) for field in target_df.schema)
            )
        )


class ConnectionVocabulary:
    """Connection category and label counts in ``folder/vocabulary``, updated incrementally from the feed.

    Each value has a current count, ``n_rows``, and an initial count, ``n_initial``.

    ``folder/messages`` is a write-ahead log of counted messages. A refresh logs its new messages first, then upserts
    their counts under the same version. If it is interrupted between the two writes, the next refresh completes it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.counts = VersionedTable(spark, f"{folder}/vocabulary", key=VALUE_KEY)
        self._messages = VersionedTable(spark, f"{folder}/messages")

    def start_from(self, raw_df: DataFrame) -> None:
        """Write the vocabulary of ``raw_df`` as version 1, unless the table already exists."""
        filled_df = fill_categories(raw_df, CONNECTIONS.categories)
        counts_df = count_values(filled_df, CONNECTIONS.indexed)
        self.counts.replace(counts_df.withColumn("n_initial", col("n_rows")), version=1)

    def refresh(self, feed_df: DataFrame) -> None:
        """Update the counts with the raw feed messages that have not been processed yet."""
        self._count_listed_messages()
        new_messages_df = (
            fill_categories(feed_df, CONNECTIONS.categories)
            .select("message_id", *CONNECTIONS.indexed)
            .distinct()
        )
        if self._messages.versions():
            new_messages_df = new_messages_df.join(
                self._messages.read(), "message_id", "left_anti"
            )
        self._messages.add(new_messages_df, self.counts.next_version())
        self._count_listed_messages()

    def _count_listed_messages(self) -> None:
        version = self.counts.next_version()
        if version in self._messages.versions():
            increments_df = count_values(
                self._messages.written_at(version), CONNECTIONS.indexed, "n_added"
            )
            updates_df = increments_df.join(
                self.counts.read(), list(VALUE_KEY), "left"
            ).fillna(0)
            total = col("n_rows") + col("n_added")
            self.counts.add(
                updates_df.select(*VALUE_KEY, total.alias("n_rows"), "n_initial"),
                version,
            )


def merge_viewing_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected sessions from the feed into the stored viewing table."""
    table = ViewingSessionTable(spark, resolve_output_folder(spark, output))
    table.start_from(read_table(spark, data_dir, "viewing_history"))
    table.merge(read_table(spark, data_dir, "viewing_feed"))
    return table.sessions.read().select(
        "session_id", "delivery_id", "viewer_id", *VIEWING.columns
    )


def refresh_connection_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed's counts into the stored vocabularies exactly once, and report which initial indices changed.

    If an index changes, feature tables encoded with the old and new indices are incompatible.
    """
    vocabulary = ConnectionVocabulary(spark, resolve_output_folder(spark, output))
    vocabulary.start_from(read_table(spark, data_dir, "connection_records"))
    vocabulary.refresh(read_table(spark, data_dir, "connection_feed"))
    counts_df = vocabulary.counts.read()
    initial_counts_df = counts_df.filter(col("n_initial") > 0).withColumn(
        "n_rows", col("n_initial")
    )
    return compare_vocabularies(initial_counts_df, counts_df)
