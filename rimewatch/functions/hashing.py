"""Message identifiers: content hashes, log positions and pseudonyms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSETS_PER_PARTITION = 10**12
PSEUDONYM_LENGTH = 16


def message_hash(topic: Column, payload: Column) -> Column:
    """Return the hex SHA-256 of the topic, a zero byte and the payload, used as the message id."""
    return F.sha2(F.concat(topic.cast("binary"), F.lit(b"\x00"), payload), 256)


def log_event_id(partition: Column, offset: Column) -> Column:
    """Encode a log partition and offset as an event id, or null if the position is invalid.

    Ids are negative to avoid collisions with journal ids.
    """
    partition_start = F.try_multiply(
        partition.cast("long") + 1, F.lit(OFFSETS_PER_PARTITION)
    )
    return F.when(
        (partition >= 0) & (offset >= 0), -F.try_add(partition_start, offset) - 1
    )


def is_log_event_id(event_id: Column) -> Column:
    """Return whether an event id encodes a log position."""
    return event_id < -OFFSETS_PER_PARTITION


def log_partition(event_id: Column) -> Column:
    """Extract the partition from an id created by ``log_event_id``."""
    return (
        F.call_function("div", -(event_id + 1), F.lit(OFFSETS_PER_PARTITION)) - 1
    ).cast("int")


def log_offset(event_id: Column) -> Column:
    """Extract the offset from an id created by ``log_event_id``."""
    return -(event_id + 1) % OFFSETS_PER_PARTITION


def pseudonym(value: Column, salt: str) -> Column:
    """Return a deterministic token (a truncated, salted SHA-256 hash), or null for null input."""
    return F.substring(F.sha2(F.concat(value, F.lit(salt)), 256), 1, PSEUDONYM_LENGTH)
