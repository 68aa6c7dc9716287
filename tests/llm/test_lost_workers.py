"""Tests that corpus operators with shuffles return the same rows after worker loss."""

from rimewatch.llm import queries
from tests.support.lost_workers import assert_recovers_from_worker_loss


def test_shuffle_queries_recover_from_worker_loss(spark, data_dir):
    shuffle_queries = (
        queries.near_duplicate_groups,
        queries.source_mix,
        queries.document_shards,
        queries.license_findings,
        queries.packed_token_round_trip,
    )
    assert_recovers_from_worker_loss(spark, data_dir, shuffle_queries)
