"""Test that streaming output is independent of arrival order, micro-batch size and point of interruption."""

import os
from collections import Counter
from threading import Event

import pyarrow as pa
import pytest

from coppice.datasets import CONNECTIONS
from coppice.operators import joins, vocabulary
from coppice.operators.scoring import predicted_class
from coppice.operators.training import UntrainableError
from coppice.plans.common_sql import MESSAGES
from coppice.sources.models import ModelStore
from coppice.sources.stored_table import VersionedTable
from coppice.sources.tables import read_table
from coppice.streaming import (
    connections,
    final_tables_sql,
    landing,
    refitting,
    sweeps,
    viewing,
)
from coppice.streaming.runner import Pace, deduplicate, read_feed, start
from tests.brute_force import read_clean_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import (
    CAPTURE_LINE,
    CONNECTION_FILES,
    make_edge_case_tables,
    land_file,
    write_csv_files,
    write_tables,
)

TABLES = make_edge_case_tables(trainable=True)
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def prepare_pending_feed(data_dir, feed):
    """Write all tables except `feed`, which starts empty. Return the data directory and the feed in three chunks."""
    write_tables(
        data_dir, {name: table for name, table in TABLES.items() if name != feed}
    )
    (data_dir / f"{feed}.parquet").mkdir()
    return str(data_dir), [
        TABLES[feed].slice(150),
        TABLES[feed].slice(0, 60),
        TABLES[feed].slice(60, 90),
    ]


@pytest.mark.parametrize(
    ("job", "feed", "after"),
    [
        (viewing.stream_daily_plan_accuracy, "viewing_feed", True),
        (connections.stream_connection_vocabulary, "connection_feed", True),
        (connections.stream_score_connections, "connection_feed", False),
        (connections.stream_connection_feed_health, "connection_feed", True),
        (sweeps.stream_sweep_progress, "fit_runs", False),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_stream_resumes_after_mid_batch_failure(
    spark, trainable_dir, tmp_path, stop_at_write, job, feed, after
):
    data_dir, (first, second, third) = prepare_pending_feed(tmp_path / "in", feed)
    output = str(tmp_path / "out")
    assert job(spark, data_dir, output).collect() == []
    land_file(tmp_path / "in", feed, first)
    land_file(tmp_path / "in", feed, second)
    with stop_at_write(2, after):
        job(spark, data_dir, output, ONE_FILE_PER_BATCH)
    os.utime(
        land_file(tmp_path / "in", feed, third), (0, 1)
    )  # Late-arriving file with a 1970 modification time
    assert_same_rows(
        job(spark, data_dir, output, ONE_FILE_PER_BATCH).collect(),
        job(spark, trainable_dir).collect(),
    )
    assert ModelStore(spark, f"{output}/model").versions() in ([], [1])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_replayed_batch_does_not_duplicate_deliveries(spark, trainable_dir, tmp_path):
    data_dir, chunks = prepare_pending_feed(tmp_path / "in", "viewing_feed")
    output = tmp_path / "out"
    assert (
        viewing.stream_clean_viewing_feed(spark, data_dir, str(output)).collect() == []
    )
    for batch_id, chunk in enumerate(chunks):
        land_file(tmp_path / "in", "viewing_feed", chunk)
        stored_df = viewing.stream_clean_viewing_feed(spark, data_dir, str(output))
        # Simulate a failure after the batch is written but before it is recorded in the commit log.
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (output / "checkpoint" / "commits" / name).unlink()
    assert_matches_sql(
        stored_df, trainable_dir, final_tables_sql.STREAM_CLEAN_VIEWING_FEED
    )


def test_rejects_existing_table_with_missing_checkpoint(spark, trainable_dir, tmp_path):
    VersionedTable(spark, f"{tmp_path}/sweeps").add(spark.range(1), version=0)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        sweeps.stream_sweep_progress(spark, trainable_dir, str(tmp_path))


def test_small_batches_are_compacted_while_streaming(spark, trainable_dir, tmp_path):
    for offset in range(0, len(TABLES["fit_runs"]), 26):
        land_file(tmp_path / "in", "fit_runs", TABLES["fit_runs"].slice(offset, 26))
    status_df = sweeps.stream_sweep_progress(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), ONE_FILE_PER_BATCH
    )
    assert_matches_sql(status_df, trainable_dir, final_tables_sql.STREAM_SWEEP_PROGRESS)
    assert len(VersionedTable(spark, f"{tmp_path}/out/sweeps").superseded_paths()) == 17


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    land_file(tmp_path, "flood", pa.table({"id": [7] * 30_000 + list(range(100))}))
    deduped_df = deduplicate(
        read_feed(spark, str(tmp_path), "flood", "id long", Pace()), "id"
    )
    query = start(
        deduped_df.writeStream.format("memory").queryName("flood"),
        str(tmp_path / "state"),
        Pace(),
    )
    query.awaitTermination()
    assert sorted(
        row.id for row in deduped_df.sparkSession.table("flood").collect()
    ) == list(range(100))
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


@pytest.mark.parametrize(
    ("pace", "wanted"), [(Pace(), 4), (Pace(state_partitions=7), 7)]
)
def test_state_partition_count_uses_trigger_settings_or_session_default(
    spark, tmp_path, pace, wanted
):
    land_file(tmp_path, "ids", pa.table({"id": [1]}))
    original_conf = spark.conf.getAll
    deduped_df = deduplicate(
        read_feed(spark, str(tmp_path), "ids", "id long", pace), "id"
    )
    query = start(deduped_df.writeStream.format("noop"), str(tmp_path / "state"), pace)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == wanted
        and "rocksdbPutCount" in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_file_id_is_parsed_from_decoded_file_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in (
        "capture 17.csv",
        "capture-2017.csv",
        "capture (3).csv",
        "a+b%4.csv",
        "no number.csv",
    ):
        (tmp_path / "in" / name).write_text(CAPTURE_LINE)
    loaded_df = landing.load_connection_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert dict(loaded_df.select("file_id", "n_rows").collect()) == dict.fromkeys(
        [17, 2017, 3, 4, None], 1
    )
    assert (
        VersionedTable(spark, f"{tmp_path}/out/files").read().filter("lacks_id").count()
        == 1
    )


def test_feed_health_with_vocabulary_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(vocabulary, "list_values", lambda *_: None)
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    health_df = connections.stream_connection_feed_health(spark, awkward_dir)
    assert_matches_sql(
        health_df, awkward_dir, final_tables_sql.STREAM_CONNECTION_FEED_HEALTH
    )


@pytest.mark.parametrize("after", [False, True])
def test_each_capture_file_is_loaded_exactly_once(
    spark, tmp_path, stop_at_write, after
):
    landing_dir = tmp_path / "landing 1%"
    output = str(tmp_path / "out")
    input_dir = write_csv_files(landing_dir, [])
    assert landing.load_connection_files(spark, input_dir, output).collect() == []
    write_csv_files(landing_dir / "day [2]", CONNECTION_FILES[1:4], first_id=2)
    with stop_at_write(1, after):
        landing.load_connection_files(spark, input_dir, output, Pace(files_per_batch=2))
    write_csv_files(landing_dir, CONNECTION_FILES[:1])
    for _ in range(2):
        assert_same_rows(
            landing.load_connection_files(spark, input_dir, output).collect(),
            [
                (1, "benign", 3, 0, 300.0),
                (1, None, 3, 3, 0.0),
                (2, "benign", 2, 1, 300.0),
            ]
            + [(3, None, 1, 0, 300.0), (3, "flood", 1, 0, -7.0)],
        )
    file_status_df = (
        VersionedTable(spark, f"{output}/files").read().select("file_id", "problem")
    )
    assert_same_rows(
        file_status_df.collect(),
        [(1, None), (2, None), (3, None), (4, "41 fields instead of 42")],
    )
    assert VersionedTable(spark, f"{output}/connections").read().columns == [
        "file_id",
        *CONNECTIONS.columns,
    ]


def test_scoring_continues_during_refit_then_switches_models(
    spark, tmp_path, monkeypatch
):
    data_dir, chunks = prepare_pending_feed(tmp_path / "in", "connection_feed")
    scorer = refitting.RefittingScorer(
        read_table(spark, data_dir, "connection_records"), str(tmp_path / "out")
    )
    trigger = Pace(interval="100 milliseconds")
    query = scorer.start_scoring(
        connections.read_deliveries(spark, data_dir, trigger), trigger
    )

    def ingest(chunk):
        land_file(tmp_path / "in", "connection_feed", chunk)
        query.processAllAvailable()

    def ingest_then_train(*args, train=refitting.train_on_finite):
        ingest(chunks[1])
        return train(*args)

    try:
        ingest(chunks[0])
        monkeypatch.setattr(refitting, "train_on_finite", ingest_then_train)
        scorer.refit()
        ingest(chunks[2])
    finally:
        query.stop()

    expected_versions = {}
    for chunk, version in zip(chunks, (0, 0, 1)):
        expected_versions = (
            dict.fromkeys(chunk["message_id"].to_pylist(), version) | expected_versions
        )
    assert_same_rows(
        scorer.verdicts().select("message_id", "model_version").collect(),
        expected_versions.items(),
    )
    for version in (0, 1):
        scored_df = scorer.messages.read().filter(f"model_version = {version}")
        label_pairs = scored_df.select(
            "predicted_label", predicted_class(scorer.models.load(version))
        ).collect()
        assert all(stored == recomputed for stored, recomputed in label_pairs)


def test_refitting_resumes_and_trains_final_model_on_all_finite_rows(
    spark, trainable_dir, tmp_path
):
    data_dir, chunks = prepare_pending_feed(tmp_path / "in", "connection_feed")
    output = str(tmp_path / "out")
    for new_chunks in (chunks[:1], chunks[1:], []):
        for chunk in new_chunks:
            land_file(tmp_path / "in", "connection_feed", chunk)
        predictions = refitting.stream_refit_connection_tree(
            spark, data_dir, output
        ).collect()
    messages = read_clean_rows(trainable_dir, MESSAGES, CONNECTIONS)
    models = ModelStore(spark, f"{output}/model")
    n_first = len(set(chunks[0]["message_id"].to_pylist()))
    assert Counter(row.model_version for row in predictions) == {
        0: n_first,
        1: len(messages) - n_first,
    }
    n_finite = sum(
        all(abs(row[name]) < float("inf") for name in CONNECTIONS.numbers)
        for row in messages
    )
    assert (models.versions(), models.load().train_rows) == (
        [0, 1, 2],
        len(TABLES["connection_records"]) + n_finite,
    )


def test_background_refit_handles_high_cardinality_burst_without_blocking_writes(
    spark, tmp_path, monkeypatch
):
    data_dir, _ = prepare_pending_feed(tmp_path / "in", "connection_feed")
    scorer = refitting.RefittingScorer(
        read_table(spark, data_dir, "connection_records"), str(tmp_path / "out")
    )
    trigger = Pace(interval="100 milliseconds")
    refit_started = Event()
    batch_stored = Event()

    def ingest(ids):
        land_file(
            tmp_path / "in",
            "connection_feed",
            pa.table({"message_id": ids, "service": [f"junk {n}" for n in ids]}),
        )
        query.processAllAvailable()

    def wait_then_train(*args, train=refitting.train_on_finite):
        refit_started.set()
        assert batch_stored.wait(300)
        return train(*args)

    with scorer.running(
        connections.read_deliveries(spark, data_dir, trigger), trigger
    ) as query:
        monkeypatch.setattr(refitting, "train_on_finite", wait_then_train)
        ingest(list(range(21_000)))
        assert refit_started.wait(300)
        ingest([-1])
        assert (scorer.messages.versions(), scorer.models.versions()) == ([0, 1], [0])
        batch_stored.set()
        while scorer.models.versions() == [0]:
            assert not query.awaitTermination(1)
        ingest([-2])
    post_burst_df = (
        scorer.verdicts().filter("message_id < 0").select("message_id", "model_version")
    )
    assert dict(post_burst_df.collect()) == {-1: 0, -2: 1}
    assert (
        scorer.models.versions() == [0, 1, 3]
        and scorer.models.load(1).max_bins > 21_000
    )


def test_failed_refit_stops_stream(spark, trainable_dir, tmp_path, monkeypatch):
    def train_only_once(*args, train=refitting.train_on_finite):
        if (tmp_path / "model").exists():
            raise UntrainableError("refused by the test")
        return train(*args)

    monkeypatch.setattr(refitting, "train_on_finite", train_only_once)
    with pytest.raises(UntrainableError, match="refused by the test"):
        refitting.stream_refit_connection_tree(
            spark, trainable_dir, str(tmp_path), Pace(interval="1 second")
        )
    assert ModelStore(spark, f"{tmp_path}/model").versions() == [0]
