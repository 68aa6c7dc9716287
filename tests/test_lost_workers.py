"""Tests that jobs with multiple shuffles return the same rows after worker loss."""

from rimewatch.queries import indicators, journal, warehouse
from tests.support.lost_workers import assert_recovers_from_worker_loss


def test_multi_shuffle_queries_recover_from_worker_loss(spark, data_dir):
    queries = (
        warehouse.fct_temperature_excursion,
        warehouse.export_raw_jsonl,
        journal.machine_summary,
        indicators.exposure_investigation_groups,
    )
    assert_recovers_from_worker_loss(spark, data_dir, queries)
