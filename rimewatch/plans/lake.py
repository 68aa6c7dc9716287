"""Daily metrics computed directly from exported payloads to independently validate the warehouse.

These metrics use the fixed cold-chain range instead of the rule table. Payloads without a numeric
temperature are excluded, whereas the warehouse counts them as compliant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.numbers import rounded_ratio
from rimewatch.functions.strict_json import JsonFields
from rimewatch.functions.text import any_of
from rimewatch.functions.thermal import (
    COLD_MACHINE_TYPES,
    COLD_MAX_C,
    COLD_MIN_C,
    is_cold_machine,
    range_deviation,
    range_status,
)
from rimewatch.functions.times import parse_timestamp, utc_date
from rimewatch.operators.joins import join_groups
from rimewatch.plans.marts import DAILY_KEY, compliance_measures

# Explicit schema for JSON lines in the data lake.
LAKE_LINE = JsonFields(
    "payload_json",
    texts=(
        "timestamp",
        "site_id",
        "machine_id",
        "machine_type",
        "zone",
        "room_id",
        "batch_id",
        "state",
        "alarm_code",
    ),
    values=("temperature_c", "humidity_pct"),
)

# Temperatures use the first of these types that fits. Magnitudes >= 1e28 fall back to double.
_HIGH_SCALE_TYPE = "decimal(37,24)"
_WIDE_TYPE = "decimal(38,10)"


def daily_metrics(lines: DataFrame) -> DataFrame:
    """Compute compliance, mean temperature and maximum deviation per day, site, zone and room."""
    return (
        daily_metrics_with_line_counts(lines)
        .where("is_eligible")
        .drop("is_eligible", "line_count")
    )


def daily_metrics_with_line_counts(lines: DataFrame) -> DataFrame:
    """Compute daily metrics with a ``line_count``, plus one row for all ineligible lines.

    The extra row lets a job report its input line count without a second scan.
    """
    # Count but skip parsing lines with no cold machine type and no Unicode escape to encode one.
    line = F.col("payload_json")
    may_be_cold = any_of(
        line.contains(substring) for substring in (*COLD_MACHINE_TYPES, "\\u")
    )
    parsed = LAKE_LINE.parse(
        lines.select(F.when(may_be_cold, line).alias("payload_json"))
    )
    temperature = F.col("temperature")
    high_scale = F.col("fine")
    typed = parsed.withColumns(
        {
            "temperature": LAKE_LINE.number("temperature_c"),
            "fine": LAKE_LINE.decimal("temperature_c", _HIGH_SCALE_TYPE),
        }
    ).withColumn(
        "wide",
        F.when(high_scale.isNull(), LAKE_LINE.decimal("temperature_c", _WIDE_TYPE)),
    )
    is_eligible = F.coalesce(
        is_cold_machine(LAKE_LINE.text("machine_type")) & temperature.isNotNull(),
        F.lit(False),
    )
    grain = {
        "observation_date": utc_date(parse_timestamp(LAKE_LINE.text("timestamp"))),
        **{name: LAKE_LINE.text(name) for name in ("site_id", "zone", "room_id")},
    }
    readings = typed.select(
        is_eligible.alias("is_eligible"),
        *(F.when(is_eligible, value).alias(name) for name, value in grain.items()),
        *_temperature_components(),
        F.when(high_scale.isNull(), range_status(temperature, COLD_MIN_C, COLD_MAX_C))
        .otherwise(range_status(high_scale, COLD_MIN_C, COLD_MAX_C))
        .alias("temperature_status"),
        F.when(high_scale.isNull(), _deviation(temperature))
        .otherwise(_deviation(high_scale))
        .alias("deviation"),
    )
    return readings.groupBy("is_eligible", *grain).agg(
        F.count("*").alias("line_count"),
        *compliance_measures(),
        _mean_from_components().alias("average_temperature_c"),
        F.max("deviation").alias("maximum_deviation_c"),
    )


def reconcile(lake_metrics: DataFrame, daily_mart: DataFrame) -> DataFrame:
    """Compare lake and mart counts per day, zone and room, with the result in ``verdict``."""

    def aggregate_counts(daily: DataFrame, prefix: str) -> DataFrame:
        return daily.groupBy(*DAILY_KEY).agg(
            F.sum("eligible_reading_count").alias(f"{prefix}_eligible"),
            F.sum("compliant_reading_count").alias(f"{prefix}_compliant"),
        )

    counts_match = (F.col("lake_eligible") == F.col("mart_eligible")) & (
        F.col("lake_compliant") == F.col("mart_compliant")
    )
    joined = join_groups(
        aggregate_counts(lake_metrics, "lake"),
        aggregate_counts(daily_mart, "mart"),
        DAILY_KEY,
        "full",
    )
    return joined.withColumn(
        "verdict",
        F.when(F.col("mart_eligible").isNull(), "lake_only")
        .when(F.col("lake_eligible").isNull(), "mart_only")
        .when(counts_match, "equal")
        .otherwise("different"),
    )


def _deviation(temperature: Column) -> Column:
    return F.round(range_deviation(temperature, COLD_MIN_C, COLD_MAX_C), 3).cast(
        "double"
    )


def _temperature_components() -> list[Column]:
    """Split a temperature into integer, fractional and overflow components.

    Summing them separately avoids precision loss when large and small values are mixed.
    """
    decimals = F.col("fine"), F.col("wide")
    int_parts = (
        F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)) for value in decimals
    )
    fraction = F.coalesce(*((value % 1).cast("decimal(25,24)") for value in decimals))
    return [
        F.coalesce(*int_parts, F.lit(0)).alias("whole"),
        F.coalesce(fraction, F.lit(0).cast("decimal(1,0)")).alias("fraction"),
        F.when(fraction.isNull(), F.col("temperature")).otherwise(0.0).alias("beyond"),
    ]


def _mean_from_components() -> Column:
    """Return an aggregate expression for the mean, rounded to three decimal places.

    Division falls back to double precision only when the total's magnitude is at least 1e12.
    """
    int_sum, fraction_sum, overflow_sum = map(F.sum, ("whole", "fraction", "beyond"))
    count = F.count("*")
    exact_total = F.when(
        overflow_sum == 0, int_sum.try_cast("decimal(12,0)") + fraction_sum
    )
    approx_total = overflow_sum + int_sum.cast("double") + fraction_sum.cast("double")
    return F.coalesce(
        rounded_ratio(exact_total, count, 3), F.round(approx_total / count, 3)
    )
