"""Test the rates, latency, lag, alerts and health checks derived from service metrics."""

import pytest

from rimewatch.plans import service_alerts, service_metrics
from tests.support.builders import timestamp_at, make_reading, sample, table
from tests.support.comparison import by_key, values


@pytest.fixture
def samples(spark):
    """Return a factory that builds a DataFrame from metric samples."""
    return lambda *rows: table(spark, "metric_samples", rows)


def test_counter_rates_handle_resets_duplicates_and_missing_values(samples):
    series = [
        (0, 100),
        (15, 130),
        (15, 130),
        (30, None),
        (45, float("nan")),
        (60, 6),
        (75, 12),
        (900, 72),
    ]
    rates_df = service_metrics.counter_rates(
        samples(*(sample(t, "duplicates_total", v) for t, v in series))
    )
    assert values(rates_df, "scraped_at", "rate_1m", "increase_5m") == [
        (timestamp_at(0), 0, 0),
        (timestamp_at(15), 0.5, 30),
        (timestamp_at(60), 0.6, 36),
        (timestamp_at(75), 0.2, 42),
        (timestamp_at(900), 1, 60),
    ]


def test_label_extraction_ignores_substring_matches(samples):
    labels = {
        'le="1"': "1",
        'role="x",le=""': "",
        'note="a,le=",role="x"': None,
        "": None,
    }
    df = samples(*(sample(0, "up", 1, label_text) for label_text in labels))
    assert (
        by_key(df.withColumn("le", service_metrics.label("le")), "label_text", "le")
        == labels
    )


def test_latency_percentile_is_interpolated_within_bucket(samples):
    histograms = {
        "inside": (90, 100, 100),
        "first": (100, 100, 100),
        "edge": (19, 20, 20),
        "beyond": (1, 2, 100),
    }
    rows = [
        sample(
            seconds,
            service_metrics.PROCESSING_BUCKETS,
            count * (seconds > 0),
            f'le="{bound}"',
            site_id=site,
        )
        for site, counts in histograms.items()
        for bound, count in zip(("1", "2.0", "+Inf"), counts, strict=True)
        for seconds in (0, 60)
    ]
    latency_df = service_metrics.processing_latency(samples(*rows))
    expected = {"inside": 1.5, "first": 0.95, "edge": 1.0, "beyond": 2.0}
    assert values(latency_df, "site_id", "p95_seconds", "window_end") == sorted(
        (site, p95, timestamp_at(60 * minute))
        for site, p95 in expected.items()
        for minute in range(2, 7)
    )


def test_alert_fires_only_after_pending_period(samples):
    up_series = {
        0: 0,
        45: 0,
        60: 1,
        280: 0,
        340: 0,
        355: None,
        700: 0,
        715: 1,
        730: 0,
        2_000: 0,
    }
    rows = [
        sample(t, "up", v, job_name=job)
        for t, v in up_series.items()
        for job in ("bridge", "monitor")
    ]
    assert values(
        service_alerts.sustained_firings(samples(*rows)),
        "job_name",
        "pending_since",
        "fired_at",
        "resolved_at",
    ) == [
        ("bridge", timestamp_at(280), timestamp_at(340), timestamp_at(715)),
        ("bridge", timestamp_at(730), timestamp_at(2_000), None),
    ]


def test_error_alert_resolves_five_minutes_after_last_error(samples):
    error_counts = {0: 4, 15: 5, 30: 7, 329: 7, 330: 7}
    alerts_df = service_alerts.error_firings(
        samples(*(sample(t, "dlq_messages_total", v) for t, v in error_counts.items()))
    )
    assert values(
        alerts_df, "alert_name", "fired_at", "resolved_at", "peak_increase"
    ) == [("dead_letter_activity", timestamp_at(15), timestamp_at(330), 3)]


def test_health_check_requires_all_jobs_up_and_low_lag(spark, samples):
    def make_site_rows(
        site_id: str, jobs=service_metrics.JOBS, lag: float | None = 99
    ) -> list[dict]:
        up_rows = [
            sample(t, "up", t, job_name=job, site_id=site_id)
            for job in jobs
            for t in (0, 1)
        ]
        return [*up_rows, sample(0, service_metrics.CONSUMER_LAG, lag, site_id=site_id)]

    rows = (
        make_site_rows("good")
        + make_site_rows("lagging", lag=100)
        + make_site_rows("unknown", lag=None)
        + make_site_rows("partial", ["bridge"])
    )
    health_df = service_metrics.platform_health_checks(
        samples(*rows), table(spark, "sensor_readings", [])
    )
    assert by_key(health_df, "site_id", "status") == {
        "good": "PASSED",
        **dict.fromkeys(("lagging", "unknown", "partial"), "FAILED"),
    }


def test_lag_history_uses_latest_record_after_offset_reset(spark):
    offset_timings = [(500, 0, 20), (700, 10, 20), (0, 3_600, 3_700), (3, 3_650, 3_700)]
    rows = [
        make_reading(
            0,
            5,
            source_event_id=-(10**12 + offset + 1),
            received_at=timestamp_at(received_seconds),
            loaded_at=timestamp_at(loaded_seconds),
        )
        for offset, received_seconds, loaded_seconds in offset_timings
    ]
    history_df = service_metrics.lag_history(
        table(spark, "sensor_readings", [*rows, make_reading(0, 5)])
    )
    assert values(history_df, "*") == [
        (0, timestamp_at(0), 2, 200, 1),
        (0, timestamp_at(3_600), 2, 3, 0),
    ]
