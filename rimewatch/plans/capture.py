"""Build the journal of captured broker messages and the ledger of capture runs."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.hashing import message_hash
from rimewatch.functions.numbers import percent
from rimewatch.functions.strict_json import JsonFields
from rimewatch.functions.text import decode_utf8_lenient, null_if_empty
from rimewatch.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    parse_timestamp,
    utc_date,
    utc_midnight,
)
from rimewatch.operators.intervals import union_boundaries
from rimewatch.operators.joins import BROADCAST_ROW_BYTES
from rimewatch.operators.rows import repartition_if_small
from rimewatch.plans.messages import MACHINE_SIGNAL
from rimewatch.session import materialize

TERM_KINDS = ("topic_prefix", "keyword", "signal_field", "supplier")
# Sentinel event date for messages without a valid timestamp.
UNDATED = date(1970, 1, 1)
RUN_COUNTS = ("stored_count", "duplicate_count", "ignored_count")

_IDENTITY = JsonFields("payload_text", texts=("machine_id", "asset_id", "timestamp"))


@dataclass(frozen=True)
class SignalProfile:
    """Term lists used to filter and classify captured frames, stored as one row of arrays."""

    lists: DataFrame

    @classmethod
    def from_terms(cls, terms: DataFrame) -> "SignalProfile":
        """Build a profile from any number of terms whose total size fits the broadcast limit."""
        if (
            terms.agg(F.sum(F.octet_length("term"))).first()[0] or 0
        ) > BROADCAST_ROW_BYTES:
            raise ValueError("the signal profile is too large to be sent to every task")
        entry = F.struct("term_order", "term", F.lower("term").alias("lowered"))
        term_arrays = (
            F.sort_array(
                F.collect_list(F.when(F.col("term_kind") == kind, entry))
            ).alias(kind)
            for kind in TERM_KINDS
        )
        return cls(materialize(terms.agg(*term_arrays)))

    def entries(self, *kinds: str) -> Column:
        """Return the entries for ``kinds`` in profile order, with original and lowercase terms."""
        return self.lists.select(F.concat(*kinds)).scalar()

    def terms(self, kind: str) -> Column:
        """Return the terms of one kind in their original case."""
        return self.lists.select(F.col(kind)["term"]).scalar()

    def allows(self, topic: Column) -> Column:
        """Check whether the topic starts with an allowed prefix."""
        prefixes = F.transform(
            F.sequence(F.lit(0), F.length(topic)), lambda n: F.left(topic, n)
        )
        return F.arrays_overlap(prefixes, self.terms("topic_prefix"))


def journal_entries(frames: DataFrame, profile: SignalProfile) -> DataFrame:
    """Convert frames on allowed topics to journal rows, classified using the profile's terms.

    Payloads are decoded leniently. Anything but a non-empty JSON object is kept in ``other_text``.
    If several suppliers match, the first in profile order is used.
    """

    def match_terms(column: str) -> Column:
        return F.filter(
            column, lambda entry: F.col("searched").contains(entry["lowered"])
        )["term"]

    allowed = repartition_if_small(frames.where(profile.allows(F.col("topic"))))
    search_columns = {
        "searched": F.lower(F.concat_ws(" ", "topic", "payload_text")),
        "words": profile.entries("keyword", "signal_field"),
        "suppliers": profile.entries("supplier"),
    }
    matched = (
        _IDENTITY.parse(
            allowed.withColumn("payload_text", decode_utf8_lenient(F.col("payload")))
        )
        .withColumns(search_columns)
        .withColumn("suppliers", F.slice(match_terms("suppliers"), 1, 1))
        .withColumn(
            "matched_keywords",
            F.sort_array(F.array_union(match_terms("words"), "suppliers")),
        )
    )
    has_signal_field = _IDENTITY.is_object() & F.arrays_overlap(
        F.json_object_keys("payload_text"), profile.terms("signal_field")
    )
    payload_date = utc_date(parse_timestamp(_IDENTITY.text("timestamp")))
    return matched.select(
        message_hash(F.col("topic"), F.col("payload")).alias("raw_hash"),
        F.col("frame_id").alias("id"),
        F.col("received_at").alias("received_at_utc"),
        F.col("broker_alias").alias("broker"),
        "topic",
        "qos",
        F.col("retained").cast("int"),
        F.when(_IDENTITY.is_filled_object(), F.col("payload_text")).alias(
            "payload_json"
        ),
        F.when(~_IDENTITY.is_filled_object(), F.col("payload_text")).alias(
            "other_text"
        ),
        F.when(has_signal_field, MACHINE_SIGNAL)
        .when(F.size("matched_keywords") > 0, "possible_production_signal")
        .otherwise("unclassified")
        .alias("classification"),
        "matched_keywords",
        F.coalesce(
            null_if_empty(_IDENTITY.text("machine_id")), _IDENTITY.text("asset_id")
        ).alias("machine_id"),
        F.get("suppliers", 0).alias("supplier"),
        F.coalesce(payload_date, F.lit(UNDATED)).alias("event_date"),
    )


def duplicate_rate(frames: DataFrame) -> DataFrame:
    """Compute the percentage of frames that duplicate an earlier message, per broker and day."""
    keys = {
        "broker_alias": F.col("broker_alias"),
        "received_date": utc_date("received_at"),
    }
    frame_count = F.col("stored_count") + F.col("duplicate_count")
    return _delivery_counts(frames, keys, F.lit(True)).select(
        *keys,
        frame_count.alias("frame_count"),
        "duplicate_count",
        percent(F.col("duplicate_count"), frame_count).alias("duplicate_rate_pct"),
        (F.col("duplicate_count") == 0).alias("meets_target"),
    )


def init_run_ledger(runs: DataFrame) -> DataFrame:
    """Add null count columns so that the runs match the ledger schema."""
    return runs.withColumns({name: F.lit(None).cast("long") for name in RUN_COUNTS})


def closed_runs(
    ledger: DataFrame, frames: DataFrame, profile: SignalProfile
) -> DataFrame:
    """Return ledger rows for runs that received frames, closed at their last frame, with counts."""
    counts = _delivery_counts(
        frames, {"id": F.col("run_id")}, profile.allows(F.col("topic"))
    )
    status = F.format_string("finished stored=%d duplicates=%d ignored=%d", *RUN_COUNTS)
    return (
        ledger.drop(*RUN_COUNTS)
        .join(counts, "id")
        .withColumns({"ended_at_utc": F.col("last_received_at"), "status": status})
        .select(*ledger.columns)
    )


def stale_runs(runs: DataFrame) -> DataFrame:
    """Return unclosed runs: those with no end time or still marked as running."""
    return runs.select(
        "id",
        "broker",
        "started_at_utc",
        "ended_at_utc",
        "duration_seconds",
        "status",
        F.col("ended_at_utc").isNull().alias("missing_end"),
        _is_running().alias("marked_running"),
    ).where(F.col("missing_end") | F.col("marked_running"))


def daily_availability(runs: DataFrame) -> DataFrame:
    """Compute the time covered by closed runs per broker and day, counting overlaps once."""
    start = F.col("started_at_utc")
    end = F.col("ended_at_utc")
    keys = ["broker", "capture_date"]
    inclusive_end = F.timestamp_micros(F.unix_micros(end) - 1)
    midnight = utc_midnight("capture_date")
    daily_intervals = (
        runs.where((end > start) & ~_is_running())
        .withColumn(
            "capture_date",
            F.explode(F.sequence(utc_date(start), utc_date(inclusive_end))),
        )
        .select(
            *keys,
            F.greatest(start, midnight).alias("start"),
            F.least(end, utc_midnight(F.date_add("capture_date", 1))).alias("end"),
        )
    )
    time_of_day = micros_between(midnight, "at")
    covered_micros = F.sum(F.when(F.col("opens"), -time_of_day).otherwise(time_of_day))
    coverage = (
        union_boundaries(daily_intervals, keys, "start", "end")
        .groupBy(*keys)
        .agg((covered_micros / MICROS_PER_SECOND).alias("covered_seconds"))
    )
    return (
        daily_intervals.groupBy(*keys)
        .agg(F.count("*").alias("run_count"))
        .join(coverage, keys)
        .withColumn(
            "availability_pct",
            percent(F.col("covered_seconds"), F.lit(SECONDS_PER_DAY)),
        )
    )


def _is_running() -> Column:
    return F.lower("status") == "running"


def _delivery_counts(
    frames: DataFrame, keys: Mapping[str, Column], is_allowed: Column
) -> DataFrame:
    """Count first deliveries, duplicates and ignored (not allowed) frames per group.

    Only first deliveries are identified by hash. Duplicates are counted by subtraction, which
    avoids a join.
    """
    keyed_frames = frames.withColumns(dict(keys))
    frame_counts = keyed_frames.groupBy(*keys).agg(
        F.count_if(is_allowed).alias("kept_count"),
        F.count_if(~is_allowed).alias("ignored_count"),
        F.max("received_at").alias("last_received_at"),
    )
    first_deliveries = (
        keyed_frames.where(is_allowed)
        .groupBy(F.unhex(message_hash(F.col("topic"), F.col("payload"))))
        .agg(F.min_by(F.struct(*keys), "frame_id").alias("first"))
        .select("first.*", F.lit(True).alias("is_first"))
    )
    return (
        frame_counts.unionByName(first_deliveries, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("is_first").alias("stored_count"),
            (F.sum("kept_count") - F.count("is_first")).alias("duplicate_count"),
            F.sum("ignored_count").alias("ignored_count"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
