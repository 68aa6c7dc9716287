"""Tests that incremental updates limit I/O on large tables and match a full rebuild."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rimewatch.jobs import raw_table as raw_jobs
from rimewatch.jobs.episode_table import episode_table, plan_update
from rimewatch.jobs.raw_table import (
    insert_readings,
    raw_table,
    storage_report,
    with_event_date,
)
from rimewatch.plans.excursions import episodes
from rimewatch.plans.readings import qualify_readings
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import AppendTable, KeyedTable, VersionedTable
from tests.support.builders import make_journal_row, make_payload, make_reading, table
from tests.support.comparison import assert_same_rows, by_key, values

DAY = 86_400


@pytest.fixture
def dated(spark):
    """Build a readings DataFrame with the event_date partition column."""
    return lambda *rows: with_event_date(table(spark, "sensor_readings", rows))


@contextmanager
def unreadable(folder: Folder, *patterns: str) -> Iterator[None]:
    """Temporarily corrupt the matching Parquet files so that reading one fails the test."""
    originals = {
        f: f.read_bytes()
        for p in patterns
        for f in Path(folder.path).glob(f"{p}/*.parquet")
    }
    assert originals
    for file, content in originals.items():
        file.write_bytes(b"x" * len(content))
    yield
    for file, content in originals.items():
        file.write_bytes(content)


def test_upsert_rewrites_only_affected_date_partitions(spark, folder):
    target = KeyedTable(folder, ["day", "room"], max_revisions=3, dated_by="day")

    def make_df(*rows: tuple):
        records = [
            {"day": date(1970, 1, 1 + d), "room": r, "value": v} for d, r, v in rows
        ]
        return table(spark, "day date, room string, value int", records)

    target.upsert(make_df((1, "a", 0), (2, "a", 0), (2, "b", 0), (3, "a", 0)))
    for value in range(1, 7):
        target.upsert(make_df((2, "a", value)))
    reader = spark.read.option("recursiveFileLookup", True)
    rewritten_df = reader.parquet(f"{folder.path}/*-{{fold,delta}}-*")
    assert values(rewritten_df.select("day").distinct(), "day") == [(date(1970, 1, 3),)]
    assert len(list(Path(folder.path).glob("*-fold-*"))) == 2

    target.sync(make_df(), scope=target.read().where("day = '1970-01-04'"))
    for value in (1, 2):
        target.upsert(make_df((1, "c", value)))
    assert_same_rows(
        target.read(), make_df((1, "a", 0), (1, "c", 2), (2, "a", 6), (2, "b", 0))
    )


def test_undated_table_compacts_only_buckets_with_changed_keys(spark, folder):
    target = KeyedTable(folder, ["id"], max_revisions=1)
    target.upsert(spark.range(1_000).withColumn("value", F.lit(0)))
    target.upsert(spark.range(1).withColumn("value", F.lit(1)))
    assert spark.read.parquet(f"{folder.path}/*-fold-*").count() < 40
    assert values(target.read().groupBy("value").count(), "*") == [(0, 999), (1, 1)]


def test_deduplication_scans_only_partitions_with_matching_hashes(spark, folder, dated):
    history_df = (folder / "history").write_parquet(
        dated(make_reading(-DAY, 5, raw_hash="old"))
    )
    raw = raw_table(folder / "raw", history_df.drop("event_date"))

    def insert_batch(load_name: str, **day_by_hash: int) -> list[str]:
        batch_df = dated(
            *(
                make_reading(day * DAY, 5, raw_hash=key)
                for key, day in day_by_hash.items()
            )
        )
        inserted_df = insert_readings(
            raw, batch_df, ["topic"], load_name, row_bound=len(day_by_hash)
        )
        return [key for (key,) in values(inserted_df, "raw_hash")]

    assert insert_batch("first", a=0, b=1, c=2, old=0) == ["a", "b", "c"]
    with unreadable(raw.folder, "*/event_date=2025-03-2[46]"):
        assert insert_batch("second", b=0, d=0, old=2) == ["d"]
    raw.merge_loads()
    with unreadable(folder, "history", "**/event_date=2025-03-2[45]"):
        assert insert_batch("third", c=0, e=0) == ["e"]


def test_deduplication_scans_loads_without_fingerprints(folder, dated):
    AppendTable(folder, ["event_date"]).append(
        dated(make_reading(0, 5, raw_hash="a")), "early"
    )
    duplicate_df = dated(make_reading(DAY, 5, raw_hash="a"))
    assert insert_readings(
        raw_table(folder), duplicate_df, ["topic"], "later", 1
    ).isEmpty()


def test_journal_reload_does_not_reparse_loaded_rows(spark, folder, monkeypatch):
    journal_df = table(
        spark,
        "capture_journal",
        [make_journal_row(1, make_payload()), make_journal_row(2, "alive")],
    )
    raw = raw_table(folder / "raw")
    parsed_ids = []
    parse = raw_jobs.journal_readings
    monkeypatch.setattr(
        raw_jobs,
        "journal_readings",
        lambda df: parsed_ids.append(values(df, "id")) or parse(df),
    )
    for _ in range(2):
        raw_jobs.load_journal(journal_df, raw, VersionedTable(folder / "rejects"))
    assert parsed_ids == [[(1,), (2,)], [(2,)]]


def test_compaction_preserves_rows_and_keeps_appends_idempotent(
    folder, dated, monkeypatch
):
    raw = raw_table(folder / "raw")
    loads = {
        "one": [make_reading(0, 1), make_reading(DAY, 2)],
        "two": [make_reading(1, 3), make_reading(2 * DAY, 4)],
        "three": [make_reading(DAY + 1, 5)],
    }
    for name in ("one", "two"):
        raw.append(dated(*loads[name]), name)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda *_: 1 / 0)
        raw.merge_loads()
    assert_same_rows(raw.read(), dated(*loads["one"], *loads["two"]))

    assert len(raw.merge_loads()) == 3
    raw.append(dated(*loads["three"]), "three")
    expected_df = dated(*(row for rows in loads.values() for row in rows))
    assert_same_rows(raw.read(), expected_df)
    assert raw.merge_loads() == ["event_date=2025-03-25"]
    assert raw.merge_loads() == []

    for name in loads:
        (raw.folder / f"load={name}").move_to(folder / f"archived-{name}")
    assert_same_rows(raw.append(dated(*loads["two"]), "two"), dated(*loads["two"]))
    assert_same_rows(raw_jobs.dated_readings(raw.folder), expected_df)
    report = values(
        storage_report(raw), "event_date", "merged_load_count", "file_count"
    )
    assert [row[1:] for row in report] == [(2, 1), (2, 1), (1, 1)]


def test_late_reading_update_prunes_unaffected_partitions(folder, dated, rules):
    raw = raw_table(folder / "raw")
    target = episode_table(folder / "episodes")
    initial_rows = [
        make_reading(day * DAY + s, t)
        for day in range(7)
        for s, t in ((0, 9), (30, 5), (900, 5))
    ]
    target.upsert(
        episodes(qualify_readings(raw.append(dated(*initial_rows), "known"), rules))
    )
    late_df = raw.append(
        dated(make_reading(DAY + 600, 9), make_reading(6 * DAY + 960, 9)), "late"
    )
    with unreadable(raw.folder, "*/event_date=2025-03-2[46-9]"):
        plan_update(target, raw.read(), late_df, rules).apply(target)
    assert_same_rows(target.read(), episodes(qualify_readings(raw.read(), rules)))
    assert (
        max(by_key(target.read(), "first_raw_hash", "excursion_number").values()) == 9
    )


@pytest.mark.parametrize("split_by", [(), ("zone", "room_id", "batch_id")])
def test_out_of_order_episode_updates_match_full_rebuild(
    folder, dated, rules, split_by
):
    rng = random.Random(len(split_by))

    def make_reading_near_midnight(index: int) -> dict:
        return make_reading(
            DAY * rng.choice([0, 1, 2, 5, 30]) + 100 * rng.randrange(-4, 4),
            rng.choice([20, 5, 9, 9, 30]),
            raw_hash=f"{rng.random()}",
            machine_id=f"M{index % 150}",
            machine_type=rng.choice(["sensor", "sensor", "cabinet", "dryer"]),
            batch_id=rng.choice(["B1", "B1", None]),
        )

    target, all_rows = episode_table(folder), []
    for batch_size in (2_000, 150, 300):
        new_rows = [
            make_reading_near_midnight(rng.randrange(1_000)) for _ in range(batch_size)
        ]
        all_rows += new_rows
        plan_update(target, dated(*all_rows), dated(*new_rows), rules, split_by).apply(
            target
        )
    assert_same_rows(
        target.read(), episodes(qualify_readings(dated(*all_rows), rules), split_by)
    )
