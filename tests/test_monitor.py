"""Test the monitoring metrics emitted by streaming jobs."""

import pytest
from pyspark.errors import StreamingQueryException

from rimewatch.jobs.raw_table import raw_table
from rimewatch.plans.service_alerts import error_firings
from rimewatch.plans.service_metrics import (
    final_counts,
    message_flow,
    processing_latency,
)
from rimewatch.sources.catalog import stream_table
from rimewatch.sources.logs import FolderLog
from rimewatch.sources.tables import AppendTable
from rimewatch.streaming.bridge import Bridge, frame_counter_table
from rimewatch.streaming.consumer import Consumer, load_counter_table
from rimewatch.streaming.monitor import Monitor, get_partition_lags
from rimewatch.streaming.runner import StreamConfig
from tests.support.builders import (
    append_rows,
    make_envelope,
    make_frame,
    make_payload,
    make_kafka_record,
)
from tests.support.comparison import values


def crash(*_) -> None:
    raise OSError("simulated crash")


def test_bridge_monitor_reports_message_flow_and_job_failure(spark, folder):
    bridge = Bridge(FolderLog(folder / "log"), frame_counter_table(folder / "counters"))
    monitor = Monitor("001", "bridge", bridge.counters, AppendTable(folder / "samples"))
    config = StreamConfig(folder / "progress")

    def stream_frames(*frames: dict):
        append_rows(folder.path, "mqtt_frames", frames)
        return stream_table(spark, folder.path, "mqtt_frames")

    monitor.follow(bridge.start(stream_frames(make_frame(1, make_payload())), config))
    monitor.follow(
        bridge.start(
            stream_frames(
                make_frame(2, make_payload()),
                make_frame(3, "alive"),
                make_frame(4, "{}"),
            ),
            config,
        )
    )
    with pytest.raises(StreamingQueryException):
        monitor.follow(
            config.for_each_batch(stream_frames(make_frame(5, make_payload())), crash)
        )

    samples_df = monitor.samples.read()
    assert values(
        message_flow(samples_df), "site_id", "received", "published", "rejected"
    ) == [("001", 3, 1, 2)]
    states = values(
        samples_df.where("metric_name = 'up'"), "scraped_at", "sample_value"
    )
    assert [state for _, state in states] == [1, 1, 0]


def test_failed_publish_fires_delivery_alert(spark, folder, monkeypatch):
    bridge = Bridge(FolderLog(folder / "log"), frame_counter_table(folder / "counters"))
    monitor = Monitor("001", "bridge", bridge.counters, AppendTable(folder / "samples"))
    append_rows(folder.path, "mqtt_frames", [make_frame(1, make_payload())])
    frames_df = stream_table(spark, folder.path, "mqtt_frames")
    monkeypatch.setattr(FolderLog, "append", crash)
    with pytest.raises(StreamingQueryException):
        monitor.run(lambda: bridge.start(frames_df, StreamConfig(folder / "progress")))
    alerts_df = error_firings(monitor.samples.read())
    assert values(alerts_df, "alert_name", "peak_increase") == [("delivery_error", 1)]


def test_consumer_counts_failures_and_records_once_across_restarts(
    spark, folder, monkeypatch
):
    consumer = Consumer(
        raw_table(folder / "raw"),
        AppendTable(folder / "dead_letters"),
        load_counter_table(folder / "counters"),
    )
    monitor = Monitor(
        "001", "consumer", consumer.counters, AppendTable(folder / "samples")
    )
    messages = [
        make_envelope("a", make_payload()),
        make_envelope("b", make_payload(0, "ERR")),
        "alive",
    ]
    append_rows(
        folder.path,
        "kafka_records",
        [make_kafka_record(i, msg) for i, msg in enumerate(messages)],
    )
    stream_df = stream_table(spark, folder.path, "kafka_records")
    config = StreamConfig(folder / "progress")

    with pytest.raises(StreamingQueryException):
        monitor.run(lambda: config.for_each_batch(stream_df, crash))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "insert_unseen", crash)
        monitor.run(lambda: consumer.start(stream_df, config))
    monitor.run(lambda: consumer.start(stream_df, config))

    samples_df = monitor.samples.read()
    assert values(
        final_counts(samples_df), "metric_name", "label_text", "final_value"
    ) == [
        ("consumer_errors_total", 'stage="poll"', 1),
        ("consumer_errors_total", 'stage="store"', 1),
        ("dlq_messages_total", 'reason="type_violation"', 1),
        ("dlq_messages_total", 'reason="validation"', 1),
        ("duplicates_total", "", 0),
        ("kafka_messages_consumed_total", "", 3),
        ("message_processing_seconds_bucket", 'le="+Inf"', 3),
        ("rows_inserted_total", "", 1),
    ]
    latencies = values(processing_latency(samples_df), "message_count", "p95_seconds")
    assert latencies and all(count == 3 and 0 < p95 < 300 for count, p95 in latencies)
    assert (
        values(error_firings(samples_df), "alert_name")
        == [("dead_letter_activity",)] * 2
    )


def test_lag_is_read_from_kafka_sources_only():
    kafka_source = {
        "description": "KafkaV2[Subscribe[telemetry]]",
        "endOffset": {"telemetry": {"0": 40, "1": 7}},
        "latestOffset": {"telemetry": {"0": 150, "1": 7}},
    }
    file_source = {
        "description": "FileStreamSource[log]",
        "endOffset": {"logOffset": 3},
        "latestOffset": None,
    }
    assert get_partition_lags({"sources": [kafka_source, file_source]}) == {
        'partition="0",topic="telemetry"': 110,
        'partition="1",topic="telemetry"': 0,
    }
