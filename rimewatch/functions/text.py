"""Message decoding and small string helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8_strict(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def decode_utf8_lenient(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return F.coalesce(text != "", F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Return whether the text starts with any of the prefixes (case-sensitive)."""
    return any_of(text.startswith(prefix) for prefix in prefixes)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return F.lit(list(values)).cast("array<string>")
