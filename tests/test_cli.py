"""Tests for the CLI, including pipelines that feed one job's output into the next."""

import json
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from rimewatch.cli import main
from rimewatch.jobs.episode_table import episode_table
from rimewatch.plans.excursions import episodes
from rimewatch.plans.readings import qualify_readings
from rimewatch.plans.service_metrics import CONSUMER_LAG, JOBS
from rimewatch.queries.registry import get_named_queries
from rimewatch.sources.catalog import SCHEMAS, read_table
from rimewatch.sources.tables import VersionedTable
from rimewatch.streaming.live_tables import daily_quality_table
from tests.support.builders import (
    RULES,
    timestamp_at,
    append_rows,
    make_frame,
    make_payload,
    make_reading,
    sample,
)
from tests.support.comparison import assert_same_rows, values
from tests.support.small_tables import FREEZER, ROOM

EXAMPLE_RULES = Path(__file__).parents[1] / "examples" / "rules.csv"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a command with path options relative to tmp_path; return its exit code and report."""

    def run_command(name: str, **paths: str) -> tuple[int, dict]:
        options = [
            f"--{option.replace('_', '-')}={tmp_path / path}"
            for option, path in paths.items()
        ]
        exit_code = main([name, *options], spark)
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    return run_command


def test_list_prints_every_query_with_its_docstring(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in get_named_queries().items()
    }


def test_log_pipeline_populates_marts_and_journal_load_skips_duplicates(folder, run):
    frames = [
        make_frame(1, make_payload(0, 5)),
        make_frame(2, make_payload(30, 9)),
        make_frame(3, make_payload(30, 9)),
        make_frame(4, "alive"),
    ]
    append_rows(folder.path, "mqtt_frames", frames)
    append_rows(folder.path, "measurement_rules", RULES)
    append_rows(
        folder.path,
        "signal_profile",
        [{"term_order": 1, "term_kind": "topic_prefix", "term": "plant/"}],
    )
    source = {"frames": "mqtt_frames.parquet"}

    run(
        "bridge",
        **source,
        log="log",
        counters="bridge/counters",
        progress="bridge/progress",
    )
    run(
        "consume",
        log="log",
        raw="raw",
        dead_letters="dead",
        counters="load/counters",
        progress="load/progress",
    )
    run(
        "capture",
        **source,
        profile="signal_profile.parquet",
        journal="journal",
        counters="heard",
        progress="p",
    )
    _, load_report = run(
        "load-journal", journal="journal", raw="raw", rejects="rejects"
    )
    assert load_report == {
        "inserted_count": 0,
        "duplicate_count": 2,
        "ignored_count": 1,
        "rejected_count": 0,
    }

    _, export_report = run("export-payloads", readings="raw", output="export")
    assert export_report["row_count"] == 2
    assert run(
        "daily-metrics",
        lines=export_report["path"],
        output="metrics",
        evidence="evidence",
    ) == (0, {"row_count": 1})

    run(
        "watch-readings",
        readings="raw",
        rules="measurement_rules.parquet",
        output="live",
        progress="watch",
    )
    live_mart = daily_quality_table(folder / "live/daily_quality").read()
    assert values(live_mart, "eligible_reading_count", "too_hot_reading_count") == [
        (2, 1)
    ]


@pytest.fixture
def run_on_small_tables(spark, small_dir, tmp_path, capsys):
    """Run a command, expanding placeholders to small-table paths; return exit code and report."""
    paths = {name: Path(small_dir, f"{name}.parquet") for name in SCHEMAS}
    paths |= {"data": small_dir, "sheet": EXAMPLE_RULES, "out": tmp_path / "output"}

    def run_command(command_line: str) -> tuple[int, dict]:
        args = [
            arg.format(**paths, other=tmp_path / "other")
            for arg in command_line.split()
        ]
        exit_code = main(args, spark)
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    return run_command


READINGS_ARGS = "--readings={sensor_readings} --rules={measurement_rules}"


@pytest.mark.parametrize(
    ("command_line", "stored", "columns", "expected"),
    [
        (
            "query --name=source_freshness --data={data}",
            "version=*",
            "site_id status",
            [(None, "pass"), ("001", "error"), ("2", "error")],
        ),
        (
            "archive-raw --frames={mqtt_frames} --weather={weather_documents}",
            "mqtt/year=2025/month=03/day=25",
            "frame_id",
            [(2,)],
        ),
        (
            "sync-products --products={products} --batches={batches}",
            "batches/revision=*",
            "batch_id",
            [("B1",), ("B3",), ("B5",)],
        ),
        (
            "close-capture-runs --runs={capture_runs} --frames={mqtt_frames}"
            " --profile={signal_profile}",
            "revision=*-delta-*",
            "id status",
            [(1, "finished stored=4 duplicates=1 ignored=4")],
        ),
        (
            "watch-transit --frames={mqtt_frames} --batches={batches} --products={products}"
            " --progress={other}",
            "exposure/revision=*",
            "batch_id event_count too_cold_count too_hot_count",
            [("B1", 3, 1, 1)],
        ),
        (
            "watch-frames --frames={mqtt_frames} --rules={sheet} --progress={other}"
            " --batch-limit=1",
            "raw",
            "source_event_id",
            [(1,), (3,)],
        ),
        (
            "rebuild-from-journal --journal={capture_journal} --history={sensor_readings}"
            " --rules={measurement_rules} --raw={other}/raw --rejects={other}/rejects",
            "version=*/mart_quality_daily",
            "room_id eligible_reading_count",
            [(None, 1), (None, 2), ("A", 57), ("B", 62), (ROOM, 6), (FREEZER, 2)],
        ),
        (
            f"publish-sites {READINGS_ARGS} --evidence={{other}}",
            "revision=*",
            "site_id eligible_reading_count",
            [(None, 1), (None, 2)],
        ),
        (
            f"refresh-episodes {READINGS_ARGS} --loaded-since=2025-03-24T02:00",
            "revision=*-delta-*",
            "first_raw_hash is_removed",
            [("b1", False), ("b2", True)],
        ),
        (
            f"quarantine-implausible {READINGS_ARGS} --margin-c=0 --rejects={{other}}",
            "version=*",
            "raw_hash",
            [("a1",), ("a6",), ("b3",), ("c1",), ("c2",), ("d1",)],
        ),
        (
            "export-pseudonymized --readings={sensor_readings} --salt-file={sheet}",
            "version=*",
            "isnull(site_token)",
            [(False,)] * 9 + [(True,)] * 3,
        ),
        (
            f"compile-dossiers {READINGS_ARGS} --frames={{mqtt_frames}} --batches={{batches}}"
            " --products={products}",
            "version=*/measurements",
            "batch_id source sensor_id",
            [("B1", "logger", "L1")] * 2
            + [("B1", "plant", "M1")] * 3
            + [("B2", "plant", "M1")] * 2
            + [("B3", "plant", "M3")],
        ),
        (
            "report-incidents --samples={metric_samples} --readings={sensor_readings}",
            "version=*/chronology",
            "started_at fired_at",
            [
                (timestamp_at(32), timestamp_at(32)),
                (timestamp_at(32), timestamp_at(77)),
                (timestamp_at(400), timestamp_at(400)),
            ],
        ),
        (
            f"dashboard --panel=room-ranges {READINGS_ARGS} --room={ROOM}"
            " --start=2025-03-24T01:00:30+01:00 --end=2025-03-24T00:01",
            "version=*",
            "room_id observed_max_c current_c",
            [(ROOM, 10.5, 1)],
        ),
        (
            f"dashboard --panel=last-signals {READINGS_ARGS} --last=1",
            "version=*",
            "raw_hash",
            [("a6",), ("b3",), ("d1",)],
        ),
        (
            "live-map --journal={capture_journal} --locations={machine_locations} --last=3",
            "version=*",
            "machine_id",
            [("M2",), ("noted",)],
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_writes_expected_output(
    spark, run_on_small_tables, tmp_path, command_line, stored, columns, expected
):
    assert run_on_small_tables(f"{command_line} --output={{out}}")[0] == 0
    output_df = spark.read.parquet(str(tmp_path / "output" / stored))
    assert values(output_df.selectExpr(*columns.split()), "*") == expected


def test_published_model_matches_reported_coefficients(spark, rough_dir, folder, run):
    readings_path = f"{rough_dir}/sensor_readings.parquet"
    exit_code, report = run(
        "train-models",
        readings=readings_path,
        rules=EXAMPLE_RULES,
        output="models",
        evidence="evidence",
    )
    model = PipelineModel.load(
        VersionedTable(folder / "models/risk_factors").current().path
    )
    regression = model.stages[-1]
    assert (exit_code, list(report.values())) == (
        0,
        [*regression.coefficients, regression.intercept],
    )
    assert VersionedTable(folder / "models/early_warning").versions()


@pytest.mark.parametrize(
    "command",
    [
        "check-outages",
        "check-freshness --locations={machine_locations} --samples={metric_samples}",
    ],
    ids=["outages", "freshness"],
)
def test_check_fails_against_wall_clock_when_all_sites_are_stale(
    run_on_small_tables, command
):
    command_line = f"{command} --readings={{sensor_readings}} --evidence={{other}}"
    stalest_site_plus_two_hours = timestamp_at(78 + 7_200).isoformat()
    assert (
        run_on_small_tables(f"{command_line} --as-of={stalest_site_plus_two_hours}")[0]
        == 0
    )
    exit_code, report = run_on_small_tables(command_line)
    assert (exit_code, report["status"]) == (1, "FAILED")


def test_outage_check_fails_before_first_load(spark, run_on_small_tables, tmp_path):
    command_line = "check-outages --readings={sensor_readings} --evidence={other} --as-of=2025-01-01"
    assert run_on_small_tables(command_line) == (1, {"outages": {}, "status": "FAILED"})
    verdict_df = spark.read.json(str(tmp_path / "other/verdict/version=*"))
    assert values(verdict_df, "as_of", "was_loaded") == [
        ("2025-01-01T00:00:00.000000+00:00", False)
    ]


def test_default_incremental_refresh_matches_full_rebuild(spark, folder, run, rules):
    append_rows(folder.path, "measurement_rules", RULES)
    paths = {
        "readings": "sensor_readings.parquet",
        "rules": "measurement_rules.parquet",
    }
    batches = (
        [make_reading(0, 9), make_reading(30, 5), make_reading(200_000, 9)],
        [make_reading(100_000, 9), make_reading(100_030, 9), make_reading(300_000, 1)],
    )
    for rows in batches:
        append_rows(folder.path, "sensor_readings", rows)
        _, report = run("refresh-episodes", **paths, output="episodes")
    assert report == {"insert": 2}
    rebuilt_df = episodes(
        qualify_readings(read_table(spark, folder.path, "sensor_readings"), rules)
    )
    assert_same_rows(episode_table(folder / "episodes").read(), rebuilt_df)


def test_platform_check_exits_nonzero_when_a_site_fails(folder, run):
    paths = {
        "samples": "metric_samples.parquet",
        "readings": "sensor_readings.parquet",
        "evidence": "evidence",
    }
    append_rows(folder.path, "sensor_readings", [])
    healthy_samples = [
        sample(0, CONSUMER_LAG, 0),
        *(sample(0, "up", 1, job_name=job) for job in JOBS),
    ]
    append_rows(folder.path, "metric_samples", healthy_samples)
    assert run("check-platform", **paths) == (
        0,
        {"sites": {"PASSED": 1}, "status": "PASSED"},
    )
    append_rows(folder.path, "metric_samples", [sample(15, "up", 0)])
    assert run("check-platform", **paths) == (
        1,
        {"sites": {"FAILED": 1}, "status": "FAILED"},
    )
    assert len(list(Path(folder.path, "evidence").glob("version=*"))) == 2
