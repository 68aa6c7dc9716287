"""Test the models against exact solutions, held-out data and synthetic cases with known causes."""

import json
from datetime import timedelta
from itertools import groupby, pairwise, takewhile
from operator import itemgetter
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rimewatch.models import causes, early_warning, risk_factors, trends
from rimewatch.plans.readings import qualify_readings
from rimewatch.plans.weather import validate_documents, deduplicate_snapshots
from rimewatch.queries.inputs import (
    read_episodes,
    read_qualified,
    read_readings,
    read_rules,
)
from rimewatch.queries.models import excursion_cause_attribution
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import VersionedTable
from tests.support import brute_force
from tests.support.builders import make_reading, read_rows, table, make_weather_document
from tests.support.comparison import by_key, to_records, values


@pytest.fixture(scope="module")
def judged(tables_dir) -> list[dict]:
    return brute_force.evaluate_readings(
        read_rows(tables_dir, "sensor_readings"),
        read_rows(tables_dir, "measurement_rules"),
    )


@pytest.fixture(scope="module")
def cut(tables_dir):
    event_times = [
        row["event_time"] for row in read_rows(tables_dir, "sensor_readings")
    ]
    return min(event_times) + (max(event_times) - min(event_times)) / 2


@pytest.fixture(scope="module")
def backtest(spark, tables_dir, tmp_path_factory) -> tuple[list[dict], Folder]:
    folder = Folder(spark, str(tmp_path_factory.mktemp("backtest")))
    scored_df = early_warning.backtest(
        read_qualified(spark, tables_dir),
        VersionedTable(folder / "model"),
        folder / "evidence",
    )
    return to_records(scored_df), folder


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores, float)
    labels = np.array(labels)
    return float(np.mean((np.sign(scores[labels, None] - scores[~labels]) + 1) / 2))


def test_risk_factors_match_exact_solution(spark, tables_dir, folder, judged):
    features = risk_factors.MEASURED_FEATURES
    train_rows = [
        row for row in judged if None not in itemgetter("temperature_c", *features)(row)
    ]
    x = np.array(
        [
            [*itemgetter(*features)(row), (row["state"] or "").upper() == "IDLE"]
            for row in train_rows
        ],
        float,
    )
    x = np.column_stack(
        [
            (x - x.mean(axis=0)) / np.where(x.std(axis=0), x.std(axis=0), 1),
            np.ones(len(x)),
        ]
    )
    y = np.array([row["distance"] != 0 for row in train_rows], float)
    penalty = np.diag([0.01] * 4 + [0])
    weights = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)

    qualified_df = read_qualified(spark, tables_dir)
    model_table = VersionedTable(folder)
    factors_df = risk_factors.fit_risk_factors(qualified_df, model_table)
    expected = dict(zip((*risk_factors.FEATURES, "intercept"), weights, strict=True))
    assert by_key(factors_df, "feature", "coefficient") == pytest.approx(
        expected, abs=1e-3
    )
    assert set(values(factors_df, "training_count", "out_of_range_count")) == {
        (len(y), y.sum())
    }
    predictions_df = PipelineModel.load(model_table.current().path).transform(
        risk_factors.operating_conditions(qualified_df)
    )
    risks = sorted(
        row.probability[1] for row in predictions_df.select("probability").collect()
    )
    assert risks == pytest.approx(sorted(p), abs=1e-3)


def test_single_class_input_yields_no_risk_factors(spark, folder, rules):
    features = dict.fromkeys(risk_factors.MEASURED_FEATURES, 1)
    raw_df = table(
        spark, "sensor_readings", [make_reading(0, 5, **features), make_reading(30, 9)]
    )
    assert risk_factors.fit_risk_factors(
        qualify_readings(raw_df, rules), VersionedTable(folder)
    ).isEmpty()


def test_early_warning_labels_match_brute_force(backtest, judged, cut):
    expected = {}
    for _, group in groupby(judged, itemgetter("machine_id")):
        rows = list(group)
        for i, row in enumerate(rows):
            is_in_range = row["temperature_c"] is not None and not row["distance"]
            if is_in_range and row["event_time"] >= cut:
                horizon = row["event_time"] + timedelta(seconds=300)
                lookahead_rows = takewhile(
                    lambda reading, end=horizon: reading["event_time"] <= end,
                    rows[i + 1 :],
                )
                expected[row["raw_hash"]] = any(
                    a["distance"] and b["distance"] for a, b in pairwise(lookahead_rows)
                )
    assert {row["raw_hash"]: row["went_out"] for row in backtest[0]} == expected


@pytest.mark.parametrize("tables_dir", ["data_dir"], indirect=True)
def test_early_warning_holdout_auc_is_at_least_vibration_baseline(backtest, judged):
    scored_rows, folder = backtest
    vibration = {row["raw_hash"]: row["vibration_mm_s"] or 0 for row in judged}
    labels = [row["went_out"] for row in scored_rows]
    aucs = {
        "risk_score": area_under_roc(
            [row["risk_score"] for row in scored_rows], labels
        ),
        "vibration_mm_s": area_under_roc(
            [vibration[row["raw_hash"]] for row in scored_rows], labels
        ),
    }
    assert aucs["risk_score"] >= aucs["vibration_mm_s"]
    files = Path(VersionedTable(folder / "evidence").current().path).glob("part-*")
    metrics = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert {row["score"]: row["area_under_roc"] for row in metrics} == pytest.approx(
        aucs
    )


@pytest.mark.parametrize("tables_dir", ["data_dir"], indirect=True)
def test_risk_scores_do_not_leak_future_readings(
    spark, tables_dir, folder, backtest, cut
):
    cutoff = cut + timedelta(days=3)
    perturbed_df = read_readings(spark, tables_dir).withColumn(
        "temperature_c",
        F.when(F.col("event_time") > cutoff, 99).otherwise(F.col("temperature_c")),
    )
    qualified_df = qualify_readings(perturbed_df, read_rules(spark, tables_dir))
    rescored_df = early_warning.backtest(
        qualified_df, VersionedTable(folder / "model"), folder / "evidence"
    )
    expected_scores = {
        row["raw_hash"]: row["risk_score"]
        for row in backtest[0]
        if row["event_time"] <= cutoff
    }
    assert expected_scores
    assert by_key(rescored_df, "raw_hash", "risk_score") == pytest.approx(
        expected_scores
    )


def test_drift_fit_excludes_excursions_and_requires_minimum_history(spark, rules):
    rows = [make_reading(3_600 * hour, (300 + hour) / 100) for hour in range(30)] + [
        make_reading(7, 50)
    ]
    rows += [make_reading(60 * minute, 5, machine_id="brief") for minute in range(40)]
    (fit,) = values(
        trends.sensor_drift(
            qualify_readings(table(spark, "sensor_readings", rows), rules)
        ),
        "*",
    )
    assert fit == pytest.approx(("M1", 30, 0.24, 3.29))


def test_weather_correlation_is_null_for_constant_room_temperature(spark, rules):
    documents_df = table(
        spark,
        "weather_documents",
        [make_weather_document("a", 0, 10), make_weather_document("b", 900, 20)],
    )
    rows = [make_reading(60 * i, 4 + (i >= 15)) for i in range(30)] + [
        make_reading(60 * i, 4.1, room_id="steady") for i in range(30)
    ]
    qualified_df = qualify_readings(table(spark, "sensor_readings", rows), rules)
    fits_df = trends.weather_sensitivity(
        qualified_df, deduplicate_snapshots(validate_documents(documents_df))
    )
    correlated_fit, constant_fit = values(
        fits_df, "room_id", "slope", "intercept_c", "correlation"
    )
    assert correlated_fit == pytest.approx(("CR-001-1", 0.1, 3, 1))
    assert constant_fit == pytest.approx(("steady", 0, 4.1, None))


def test_every_episode_gets_exactly_one_cause(spark, tables_dir):
    cause_by_episode = by_key(
        excursion_cause_attribution(spark, tables_dir), "first_raw_hash", "likely_cause"
    )
    assert (
        cause_by_episode.keys()
        == by_key(
            read_episodes(spark, tables_dir), "first_raw_hash", "machine_id"
        ).keys()
    )
    assert None not in cause_by_episode.values()


def test_attributes_known_causes_to_synthetic_excursions(spark, rules):
    gradual_rise = [9, 11, 10]
    scenarios = {
        ("sensor_fault", "impossible temperature"): ([-80, -80], {}),
        ("sensor_fault", "lone spike without an alarm"): ([12], {}),
        ("open_door", "door alarm"): (gradual_rise, {"alarm_code": "door_ajar"}),
        ("open_door", "sudden rise, then recovery"): ([13, 11, 9], {}),
        ("cooling_failure", "equipment alarm"): (
            gradual_rise,
            {"alarm_code": "FAULT_12"},
        ),
        ("cooling_failure", "cooling stood idle"): (gradual_rise, {"state": "idle"}),
        ("cooling_failure", "unusual vibration or current"): (
            gradual_rise,
            {"motor_current_a": 9},
        ),
        ("weather", "unusual heat outside"): (gradual_rise, {"site_id": "hot"}),
        ("overcooling", "below the range"): ([1, 0, 1], {}),
        ("undetermined", "no distinctive sign"): (gradual_rise, {"motor_current_a": 6}),
    }
    rows = []
    for index, (temperatures, overrides) in enumerate(scenarios.values()):
        machine = {"machine_id": f"M{index}"}
        rows += [
            make_reading(-30, 5, motor_current_a=5, **machine),
            make_reading(120, 5, motor_current_a=7, **machine),
        ]
        rows += [
            make_reading(30 * i, temp_c, **machine, **overrides)
            for i, temp_c in enumerate(temperatures)
        ]
    heat_wave = [
        make_weather_document(str(day), -86_400 * day, 10 if day else 35, site_id="hot")
        for day in range(5)
    ]
    weather_df = deduplicate_snapshots(
        validate_documents(table(spark, "weather_documents", heat_wave))
    )
    causes_df = causes.attribute_causes(
        qualify_readings(table(spark, "sensor_readings", rows), rules), weather_df
    )
    assert [
        row[1:] for row in values(causes_df, "machine_id", "likely_cause", "evidence")
    ] == list(scenarios)
