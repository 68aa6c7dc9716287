"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import random
from collections.abc import Callable
from functools import partial
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from rimewatch.jobs.episode_table import episode_table
from rimewatch.jobs.raw_table import raw_table
from rimewatch.plans.capture import SignalProfile
from rimewatch.plans.excursions import run_end_reason, episodes
from rimewatch.plans.loggers import EVENT_COLUMNS
from rimewatch.plans.messages import LOG_ORDER, READING_COLUMNS
from rimewatch.plans.readings import qualify_readings
from rimewatch.sources.catalog import read_table, stream_table
from rimewatch.sources.folders import Folder
from rimewatch.sources.logs import FolderLog
from rimewatch.sources.tables import AppendTable
from rimewatch.streaming import bridge, capture, consumer, live_tables, loggers
from rimewatch.streaming.quality_alerts import QualityAlertPath
from rimewatch.streaming.runner import StreamConfig
from tests.support import brute_force
from tests.support.builders import (
    timestamp_at,
    make_batch,
    append_rows,
    make_frame,
    make_logger_payload,
    make_payload,
    make_reading,
    read_rows,
)
from tests.support.comparison import (
    assert_matches_brute_force,
    assert_matches_sql,
    assert_same_rows,
    values,
)


@pytest.fixture
def feed(spark, folder, monkeypatch):
    """Return a function that appends source rows and runs a stream to completion.

    The stream resumes from its checkpoint. If ``crash_after`` is set, the first attempt fails
    right after that many writes have been committed, and the stream is restarted.
    """

    def run_stream(
        start_query: Callable,
        table_name: str,
        rows: list[dict],
        crash_after: int | None = None,
    ) -> None:
        def run_once() -> None:
            source_df = stream_table(spark, (folder / "input").path, table_name)
            start_query(source_df, StreamConfig(folder / "progress")).awaitTermination()

        append_rows((folder / "input").path, table_name, rows)
        if crash_after:
            committed_writes = []
            original_move_to = Folder.move_to

            def move_then_crash(staged: Folder, target: Folder) -> None:
                original_move_to(staged, target)
                committed_writes.append(target)
                if len(committed_writes) == crash_after:
                    raise OSError("simulated crash")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="simulated"
            ):
                patch.setattr(Folder, "move_to", move_then_crash)
                run_once()
        run_once()

    return run_stream


def split_rows(rows: list[dict], *sort_keys: str) -> tuple[list[dict], list[dict]]:
    """Sort rows by ``sort_keys``, or shuffle them if none are given, and split them in half."""
    ordered_rows = (
        sorted(rows, key=itemgetter(*sort_keys))
        if sort_keys
        else random.Random(8).sample(rows, len(rows))
    )
    return ordered_rows[: len(rows) // 2], ordered_rows[len(rows) // 2 :]


@pytest.fixture
def feed_in_halves(feed, data_dir):
    """Return a function that streams a sample table in two runs, with a crash in the second."""

    def run_stream(
        start_query: Callable, table_name: str, *sort_keys: str, crash_after: int
    ) -> None:
        first_half, second_half = split_rows(
            read_rows(data_dir, table_name), *sort_keys
        )
        feed(start_query, table_name, first_half)
        feed(start_query, table_name, second_half, crash_after)

    return run_stream


def test_bridge_publishes_and_counts_frames_exactly_once(
    folder, data_dir, feed_in_halves
):
    job = bridge.Bridge(
        FolderLog(folder / "log"), bridge.frame_counter_table(folder / "counters")
    )
    feed_in_halves(job.start, "mqtt_frames", crash_after=2)
    assert_matches_brute_force(
        job.log.envelopes(), "bridge_publish_envelopes", data_dir
    )
    assert_matches_sql(
        job.counters.read().toArrow(), "bridge_reject_counters", data_dir
    )


@pytest.mark.parametrize("crash_after", [1, 3])
def test_consumer_ingests_records_exactly_once(
    spark, folder, data_dir, feed_in_halves, crash_after
):
    job = consumer.Consumer(
        raw_table(folder / "raw", read_table(spark, data_dir, "sensor_readings")),
        AppendTable(folder / "dead_letters"),
        consumer.load_counter_table(folder / "counters"),
    )
    feed_in_halves(job.start, "kafka_records", *LOG_ORDER, crash_after=crash_after)
    assert_matches_brute_force(
        job.raw.loaded().select(*READING_COLUMNS), "ingest_envelope_stream", data_dir
    )
    assert_matches_brute_force(job.quarantine.read(), "ingest_dead_letters", data_dir)
    assert_matches_brute_force(job.load_counts(), "ingest_load_counters", data_dir)
    assert job.raw.loaded().where("loaded_at IS NULL").isEmpty()


def test_capture_deduplicates_across_runs(spark, folder, data_dir, feed_in_halves):
    job = capture.Capture(
        SignalProfile.from_terms(read_table(spark, data_dir, "signal_profile")),
        capture.journal_table(folder / "journal"),
        capture.capture_counter_table(folder / "counters"),
    )
    feed_in_halves(job.start, "mqtt_frames", "frame_id", crash_after=1)
    expected = sorted(
        (row["frame_id"],) for row in brute_force.capture_raw_journal(data_dir)
    )
    assert values(job.journal.read(), "id") == expected
    assert_matches_sql(job.counters.read().toArrow(), "capture_load_counters", data_dir)


def test_transit_exposure_counts_each_event_once(
    spark, folder, data_dir, feed_in_halves
):
    subscriber = loggers.LoggerSubscriber.under(
        folder, partial(read_table, spark, data_dir, "batches")
    )
    read_products = partial(read_table, spark, data_dir, "products")
    job = loggers.TransitMonitor(
        subscriber, read_products, loggers.exposure_table(folder / "exposure")
    )
    feed_in_halves(job.start, "mqtt_frames", crash_after=2)
    assert_matches_brute_force(
        job.exposure.read().drop("last_raw_hash"), "stream_transit_exposure", data_dir
    )
    assert subscriber.events.read().select(*EVENT_COLUMNS).count() == len(
        brute_force.logger_event_ingest(data_dir)
    )


def test_subscriber_picks_up_batches_registered_after_startup(spark, folder, feed):
    subscriber = loggers.LoggerSubscriber.under(
        folder, partial(read_table, spark, folder.path, "batches")
    )
    for frame_id, batch_id in enumerate(("B0", "B1")):
        append_rows(folder.path, "batches", [make_batch(batch_id)])
        feed(
            subscriber.start,
            "mqtt_frames",
            [make_frame(frame_id, make_logger_payload(), "plant/transport/1")],
        )
    assert values(subscriber.rejects.read(), "frame_id", "reject_reason") == [
        (0, "unknown_batch")
    ]
    assert values(subscriber.events.read(), "frame_id") == [(1,)]


def test_streaming_daily_mart_matches_batch_mart(
    spark, folder, data_dir, feed_in_halves
):
    mart = live_tables.daily_quality_table(folder / "mart")
    rules_df = read_table(spark, data_dir, "measurement_rules")
    feed_in_halves(
        lambda readings_df, config: live_tables.start_daily_quality(
            readings_df, rules_df, mart, config
        ),
        "sensor_readings",
        crash_after=1,
    )
    assert_matches_sql(mart.read().toArrow(), "mart_quality_daily", data_dir)


def test_late_reading_does_not_overwrite_newer_machine_state(folder, feed):
    state_table = live_tables.machine_state_table(folder / "states")

    def start_query(readings_df, config):
        return live_tables.start_machine_states(readings_df, state_table, config)

    feed(
        start_query,
        "sensor_readings",
        [make_reading(60, 9), make_reading(0, 5, machine_id="M2")],
        crash_after=1,
    )
    feed(start_query, "sensor_readings", [make_reading(30, 5, state="ALARM")])
    assert values(
        state_table.read(), "machine_id", "event_time", "status", "reading_count"
    ) == [
        ("M1", timestamp_at(60), "warning", 2),
        ("M2", timestamp_at(0), "normal", 1),
    ]


def test_late_readings_extend_split_and_close_stored_excursions(folder, rules, feed):
    job = live_tables.ExcursionMonitor(
        rules, raw_table(folder / "history"), episode_table(folder / "runs")
    )

    def ingest_and_get_excursions(
        *rows: dict, crash_after: int | None = None
    ) -> list[tuple]:
        feed(job.start, "sensor_readings", rows, crash_after)
        return values(
            job.runs.read(), "excursion_started_at", "reading_count", run_end_reason()
        )

    assert ingest_and_get_excursions(make_reading(-200, 9), make_reading(200, 9)) == [
        (timestamp_at(-200), 1, "gap"),
        (timestamp_at(200), 1, "open"),
    ]
    assert ingest_and_get_excursions(make_reading(0, 9), crash_after=1) == [
        (timestamp_at(-200), 3, "open")
    ]
    assert ingest_and_get_excursions(make_reading(5, 99, machine_type="dryer")) == [
        (timestamp_at(-200), 3, "open")
    ]
    assert ingest_and_get_excursions(make_reading(100, 5), make_reading(900, 5)) == [
        (timestamp_at(-200), 2, "in_range"),
        (timestamp_at(200), 1, "gap"),
    ]


def test_streaming_excursions_match_batch_excursions(
    spark, folder, data_dir, feed_in_halves
):
    rules_df = read_table(spark, data_dir, "measurement_rules")
    job = live_tables.ExcursionMonitor(
        rules_df, raw_table(folder / "history"), episode_table(folder / "runs")
    )
    feed_in_halves(job.start, "sensor_readings", crash_after=2)
    qualified_df = qualify_readings(
        read_table(spark, data_dir, "sensor_readings"), rules_df
    )
    assert_same_rows(job.runs.read(), episodes(qualified_df, split_by=()))


def test_inactivity_alert_is_opened_updated_closed_and_retracted(folder, feed):
    job = live_tables.InactivityMonitor(live_tables.span_table(folder / "spans"))

    def ingest_and_get_alerts(machine_id: str, seconds: float) -> list[tuple]:
        feed(
            job.start,
            "sensor_readings",
            [
                make_reading(
                    0, 5, machine_id=machine_id, received_at=timestamp_at(seconds)
                )
            ],
        )
        return values(
            job.alerts().where("machine_id = 'M1'"),
            "silent_since",
            "resumed_at",
            "silent_seconds",
        )

    assert ingest_and_get_alerts("M1", 0) == ingest_and_get_alerts("M2", 300) == []
    assert ingest_and_get_alerts("M2", 400) == [(timestamp_at(0), None, 400)]
    assert ingest_and_get_alerts("M1", 600) == [
        (timestamp_at(0), timestamp_at(600), 600)
    ]
    assert ingest_and_get_alerts("M1", 300) == []


def test_inactivity_alerts_do_not_depend_on_arrival_order(
    folder, data_dir, feed_in_halves
):
    job = live_tables.InactivityMonitor(live_tables.span_table(folder / "spans"))
    feed_in_halves(job.start, "sensor_readings", crash_after=1)
    assert_matches_sql(job.alerts().toArrow(), "stream_silence_alerts", data_dir)


def test_quality_alert_pipeline_confirms_and_retracts_excursion(folder, rules, feed):
    job = QualityAlertPath.under(folder / "path", rules)

    def ingest_and_get_alerts(
        *frames: dict, crash_after: int | None = None
    ) -> list[tuple]:
        feed(job.start, "mqtt_frames", frames, crash_after)
        return values(job.alerts.read(), "excursion_started_at", "reading_count")

    assert (
        ingest_and_get_alerts(
            make_frame(1, make_payload(0, 9)),
            make_frame(2, make_payload(0, 9)),
            make_frame(3, make_payload(5, "ERR")),
        )
        == []
    )
    assert ingest_and_get_alerts(
        make_frame(4, make_payload(0, 9)),
        make_frame(5, make_payload(60, 9)),
        crash_after=3,
    ) == [(timestamp_at(0), 2)]
    assert ingest_and_get_alerts(make_frame(6, make_payload(30, 5))) == []
    assert values(job.raw.read(), "source_event_id") == [(1,), (5,), (6,)]
    assert values(job.rejects.read(), "frame_id", "reject_reason") == [
        (3, "unfit_value")
    ]


def test_stream_handles_calendar_boundary_timestamps(folder, rules, feed):
    job = QualityAlertPath.under(folder / "path", rules)
    timestamps = [
        "0001-01-01T00:00:00+02:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-02:00",
    ]
    frames = [
        make_frame(i, make_payload(0, 9, timestamp=ts))
        for i, ts in enumerate(timestamps * 2)
    ]
    feed(job.start, "mqtt_frames", frames[:1])
    feed(job.start, "mqtt_frames", frames[1:3])
    feed(job.start, "mqtt_frames", frames[3:])
    assert values(job.raw.read(), "source_event_id") == [(0,), (1,), (2,)]
    assert values(job.episodes.read(), "excursion_number") == [(1,), (2,), (3,)]
