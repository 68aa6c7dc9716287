"""Collect metrics from the running bridge and consumer, using the ``metric_samples`` schema.

This lets the rates, alerts and flow reconciliation in ``plans.service_metrics`` cover these jobs.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimewatch.functions.times import MICROS_PER_SECOND
from rimewatch.operators.rows import constant_rows
from rimewatch.plans.messages import INVALID_JSON, MISSING_FIELD
from rimewatch.plans.service_metrics import (
    CONSUMER_ERRORS,
    CONSUMER_LAG,
    FLOW_COUNTERS,
    LAST_EVENT,
    PROCESSING_BUCKETS,
    UP,
)
from rimewatch.sources.tables import AppendTable, KeyedTable, generate_change_name
from rimewatch.streaming.consumer import LATENCY_BUCKETS
from rimewatch.streaming.runner import BatchNotWritten

SCRAPE_SECONDS = 15

Series = tuple[str, str]


@dataclass(frozen=True)
class Service:
    """A job's metric series: those backed by counter table columns and those counting failures."""

    counters: Mapping[Series, str]
    last_event: str
    failed_read: Series
    failed_write: Series


SERVICES = {
    "bridge": Service(
        {
            (FLOW_COUNTERS["received"], ""): "received_count",
            (FLOW_COUNTERS["published"], ""): "published_count",
            (
                FLOW_COUNTERS["rejected"],
                f'reason="{INVALID_JSON}"',
            ): "invalid_json_count",
            (
                FLOW_COUNTERS["rejected"],
                f'reason="{MISSING_FIELD}"',
            ): "missing_field_count",
        },
        last_event="last_published_at",
        failed_read=(FLOW_COUNTERS["undelivered"], ""),
        failed_write=(FLOW_COUNTERS["undelivered"], ""),
    ),
    "consumer": Service(
        {
            (FLOW_COUNTERS["consumed"], ""): "consumed_count",
            (FLOW_COUNTERS["inserted"], ""): "inserted_count",
            (FLOW_COUNTERS["duplicates"], ""): "duplicate_count",
            (FLOW_COUNTERS["dead_letters"], 'reason="validation"'): "validation_count",
            (
                FLOW_COUNTERS["dead_letters"],
                'reason="type_violation"',
            ): "type_violation_count",
            **{
                (PROCESSING_BUCKETS, f'le="{bound}"'): name
                for name, bound in LATENCY_BUCKETS.items()
            },
            (PROCESSING_BUCKETS, 'le="+Inf"'): "consumed_count",
        },
        last_event="last_appended_at",
        failed_read=(CONSUMER_ERRORS, 'stage="poll"'),
        failed_write=(CONSUMER_ERRORS, 'stage="store"'),
    ),
}


@dataclass(frozen=True)
class Monitor:
    """Scrapes a site's ``bridge`` or ``consumer`` metrics from its counters and query progress.

    All counts, including failures, are persisted, so counters survive restarts.
    """

    site_id: str
    job_name: str
    counters: KeyedTable
    samples: AppendTable

    def run(self, start: Callable[[], StreamingQuery]) -> None:
        """Scrape a baseline so that no increase is missed, then start and monitor the query."""
        self.scrape()
        self.follow(start())

    def follow(self, query: StreamingQuery) -> None:
        """Scrape periodically while the query runs, and once more after it terminates."""
        try:
            while not query.awaitTermination(SCRAPE_SECONDS):
                self.scrape(query)
        finally:
            query.stop()
            if failure := query.exception():
                self._count(failure)
            self.scrape(query)

    def scrape(self, query: StreamingQuery | None = None) -> None:
        """Append the current value of each of the job's metric series."""
        values = {
            (UP, ""): query is None or query.exception() is None,
            **self._totals(),
        }
        if query and query.lastProgress:
            lags = get_partition_lags(json.loads(query.lastProgress.json))
            values |= {(CONSUMER_LAG, labels): lag for labels, lag in lags.items()}
        samples_df = self._as_rows(values).select(
            F.current_timestamp().alias("scraped_at"),
            F.lit(self.site_id).alias("site_id"),
            F.lit(self.job_name).alias("job_name"),
            "*",
        )
        self.samples.append(samples_df, generate_change_name())

    @property
    def _service(self) -> Service:
        return SERVICES[self.job_name]

    @property
    def _failures(self) -> KeyedTable:
        folder = self.counters.folder / "_monitor" / "failures"
        return KeyedTable(folder, keys=("metric_name", "label_text"))

    def _count(self, failure: Exception) -> None:
        # Spark exposes exceptions raised in foreachBatch only as text.
        is_write_error = BatchNotWritten.__name__ in str(failure)
        series = (
            self._service.failed_write if is_write_error else self._service.failed_read
        )
        increment_df = self._as_rows({series: 1})
        self._failures.accumulate(
            increment_df, {"sample_value": F.sum}, generate_change_name()
        )

    def _totals(self) -> dict[Series, float]:
        service = self._service
        totals = dict.fromkeys(
            [*service.counters, service.failed_read, service.failed_write], 0
        )
        if self._failures.exists():
            totals |= {
                (name, labels): n for name, labels, n in self._failures.read().collect()
            }
        if self.counters.exists():
            sums = (
                F.coalesce(F.sum(name), F.lit(0)) for name in service.counters.values()
            )
            last_event_micros, *counts = (
                self.counters.read()
                .agg(F.unix_micros(F.max(service.last_event)), *sums)
                .first()
            )
            totals |= zip(service.counters, counts, strict=True)
            if last_event_micros is not None:
                totals[LAST_EVENT, f'component="{self.job_name}"'] = (
                    last_event_micros / MICROS_PER_SECOND
                )
        return totals

    def _as_rows(self, values: Mapping[Series, float]) -> DataFrame:
        samples = (
            {"metric_name": metric, "label_text": labels, "sample_value": float(value)}
            for (metric, labels), value in values.items()
        )
        return constant_rows(self.samples.folder.spark, *samples)


def get_partition_lags(progress: Mapping) -> dict[str, int]:
    """Return each Kafka partition's consumer lag from a progress report, keyed by metric labels."""
    return {
        f'partition="{partition}",topic="{topic}"': max(
            latest - end_offsets.get(partition, 0), 0
        )
        for source in progress["sources"]
        if source["description"].startswith("Kafka") and source["latestOffset"]
        for topic, end_offsets in source["endOffset"].items()
        for partition, latest in source["latestOffset"].get(topic, {}).items()
    }
