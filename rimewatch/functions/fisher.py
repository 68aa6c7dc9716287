"""Fisher's exact test for 2x2 contingency tables, as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tables whose probability is within this factor of the observed table's count as ties.
_TIE_TOLERANCE = 1 + 1e-7
_SMALLEST_P = 1e-100
# By Hoeffding's inequality, tables further than 12 * sqrt(smallest margin) from the expected table
# have a combined probability below 2e-125, too small to affect a reported p-value. Skipping them
# makes the cost of a test scale with the square root of its counts.
_MAX_STD_DEVIATIONS = 12


def fisher_two_sided(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the two-sided p-value for the table ``[[a, b], [c, d]]``, or 0 if below 1e-100."""
    a, b, c, d = (count.cast("double") for count in (a, b, c, d))
    deviation = a - F.coalesce(
        F.try_divide((a + b) * (a + c), a + b + c + d), F.lit(0.0)
    )
    max_deviation = (
        _MAX_STD_DEVIATIONS * F.sqrt(F.least(a + b, c + d, a + c, b + d)) + 1
    )
    side_sums = F.array(
        _sum_relative_probabilities(a, b, c, d, max_deviation - deviation),
        _sum_relative_probabilities(b, a, d, c, max_deviation + deviation),
    )
    p_value = F.aggregate(
        side_sums,
        F.struct(F.lit(1.0).alias("tail"), F.lit(1.0).alias("total")),
        lambda acc, side: F.struct(
            (acc.tail + side.tail).alias("tail"),
            (acc.total + side.total).alias("total"),
        ),
        lambda acc: F.when(acc.tail / acc.total >= _SMALLEST_P, acc.tail / acc.total),
    )
    return F.coalesce(F.when(F.abs(deviation) <= max_deviation, p_value), F.lit(0.0))


def _sum_relative_probabilities(
    a: Column, b: Column, c: Column, d: Column, max_shift: Column
) -> Column:
    """Sum the probabilities of tables with the same margins and a larger ``a``.

    Probabilities are relative to the observed table. ``total`` includes all these tables, and
    ``tail`` only those that are no more probable than the observed one.
    """

    def accumulate(acc: Column, shift: Column) -> Column:
        weight = acc.weight * (
            (b - shift + 1) * (c - shift + 1) / ((a + shift) * (d + shift))
        )
        return F.struct(
            weight.alias("weight"),
            (acc.tail + F.when(weight <= _TIE_TOLERANCE, weight).otherwise(0.0)).alias(
                "tail"
            ),
            (acc.total + weight).alias("total"),
        )

    step_count = F.least(b, c, F.ceil(max_shift)).cast("long")
    initial = F.struct(
        F.lit(1.0).alias("weight"), F.lit(0.0).alias("tail"), F.lit(0.0).alias("total")
    )
    return F.when(
        step_count > 0,
        F.aggregate(F.sequence(F.lit(1), step_count), initial, accumulate),
    ).otherwise(initial)
