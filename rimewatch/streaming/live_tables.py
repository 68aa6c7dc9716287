"""Tables updated from streamed readings. Each matches its batch version for any arrival order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rimewatch.jobs.episode_table import plan_update
from rimewatch.jobs.raw_table import with_event_date
from rimewatch.operators.rows import max_subquery
from rimewatch.plans.dashboards import machine_states
from rimewatch.plans.marts import DAILY_KEY, daily_quality
from rimewatch.plans.readings import filter_eligible, qualify_readings, with_rule
from rimewatch.plans.silences import (
    merge_spans,
    receipt_spans,
    silence_alerts,
    unsettled_spans,
)
from rimewatch.session import cached, materialize
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import AppendTable, KeyedTable
from rimewatch.streaming.runner import StreamConfig

# The columns needed to re-evaluate a reading against the rules.
_HISTORY_COLUMNS = (
    "raw_hash",
    "machine_id",
    "machine_type",
    "event_time",
    "received_at",
    "temperature_c",
    "state",
    "alarm_code",
)


def machine_state_table(folder: Folder) -> KeyedTable:
    """Return the table of each machine's latest reading and status."""
    return KeyedTable(folder, keys=("machine_id",))


def daily_quality_table(folder: Folder) -> KeyedTable:
    """Return the streaming version of the daily quality mart."""
    return KeyedTable(folder, keys=DAILY_KEY, dated_by="observation_date")


def span_table(folder: Folder) -> KeyedTable:
    """Return the table of machine activity spans, each with the inactivity gap that follows it."""
    return KeyedTable(
        folder, keys=("machine_id", "silent_since"), dated_by="silent_since"
    )


def history_table(folder: Folder) -> AppendTable:
    """Return the reading history table used by ``ExcursionMonitor``."""
    return AppendTable(folder, partition_by=("event_date",))


def start_machine_states(
    readings: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Maintain each machine's latest reading; an out-of-order one only increments its count."""
    return config.keep_current(machine_states(readings), table)


def start_daily_quality(
    readings: DataFrame, rules: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Maintain the daily mart; a late reading updates only the row for its day and room."""
    return config.keep_current(daily_quality(qualify_readings(readings, rules)), table)


@dataclass(frozen=True)
class ExcursionMonitor:
    """Maintains a table of out-of-range runs, including open ones.

    A reading may arrive days late and split a closed run, so past readings must be retained. They
    are stored in a date-partitioned table rather than in per-machine state, which would cause skew
    by putting a high-volume machine's entire history into one task.
    """

    rules: DataFrame
    history: AppendTable
    runs: KeyedTable

    def start(self, readings: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start monitoring a stream of readings for excursions."""
        return config.for_each_batch(
            readings.select(*_HISTORY_COLUMNS), self.write_batch
        )

    def write_batch(self, readings: DataFrame, name: str) -> None:
        """Append a micro-batch's eligible readings to the history and update the affected runs."""
        eligible_df = filter_eligible(with_rule(readings, self.rules)).select(
            *readings.columns
        )
        inserted_df = self.history.append(with_event_date(eligible_df), name)
        update = plan_update(
            self.runs, self.history.read(), inserted_df, self.rules, split_by=()
        )
        update.apply(self.runs, name)


@dataclass(frozen=True)
class InactivityMonitor:
    """Opens an alert when a machine stops reporting and closes it when reporting resumes.

    The current time is the latest ``received_at`` across all machines, so an alert can fire without
    a message from the inactive machine.
    """

    spans: KeyedTable

    def start(self, readings: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start monitoring a stream of readings for inactive machines."""
        return config.for_each_batch(
            readings.select("machine_id", "received_at"), self.write_batch
        )

    def write_batch(self, readings: DataFrame, name: str) -> None:
        """Merge a micro-batch into the activity spans and update the duration of open gaps."""
        with cached(receipt_spans(readings)) as spans:
            affected_spans = None
            if self.spans.exists():
                affected_spans = materialize(unsettled_spans(self.spans.read(), spans))
                spans = spans.unionByName(affected_spans.select(*spans.columns))
            merged_spans = merge_spans(spans, now=max_subquery(spans, "silent_since"))
            self.spans.sync(merged_spans, affected_spans, name)

    def alerts(self) -> DataFrame:
        """Return all inactivity alerts, both open and closed."""
        return silence_alerts(self.spans.read())
