"""Temperature rules for individual readings. Bounds are always inclusive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimewatch.functions.text import is_non_empty, null_if_empty

OK = "OK"
TOO_COLD = "TOO_COLD"
TOO_HOT = "TOO_HOT"
NOT_APPLICABLE = "NOT_APPLICABLE"

# The fixed cold-chain rule, for views and jobs that do not use the rule table.
COLD_MACHINE_TYPES = ("hvac_cold_room", "sensor")
COLD_MIN_C = 2
COLD_MAX_C = 8
HIGH_VIBRATION_MM_S = 4


def range_status(
    temperature: Column, minimum: Column | int, maximum: Column | int
) -> Column:
    """Return TOO_COLD, TOO_HOT or OK. A null temperature or bound is not a violation."""
    return (
        F.when(temperature < minimum, TOO_COLD)
        .when(temperature > maximum, TOO_HOT)
        .otherwise(OK)
    )


def range_deviation(
    temperature: Column, minimum: Column | int, maximum: Column | int
) -> Column:
    """Return the distance from the violated bound, or 0 if neither is violated."""
    return (
        F.when(temperature < minimum, minimum - temperature)
        .when(temperature > maximum, temperature - maximum)
        .otherwise(F.lit(0).cast("decimal(1,0)"))
    )


def is_proven_in_range(
    temperature: Column, minimum: Column | int, maximum: Column | int
) -> Column:
    """Check the range strictly, for audits: a null temperature or bound yields false."""
    return F.coalesce(temperature.between(minimum, maximum), F.lit(False))


def is_cold_machine(machine_type: Column) -> Column:
    """Return whether the fixed cold-chain rule applies to a machine type."""
    return machine_type.isin(*COLD_MACHINE_TYPES)


def is_alarming(state: Column, alarm_code: Column) -> Column:
    """Return whether the machine reports an alarm through its state or alarm code."""
    return (state == "ALARM") | is_non_empty(alarm_code)


def live_status(
    machine_type: Column, temperature: Column, state: Column, alarm_code: Column
) -> Column:
    """Return an event's highest-priority status: alarm, warning, idle or normal."""
    out_of_range = is_cold_machine(machine_type) & ~temperature.between(
        COLD_MIN_C, COLD_MAX_C
    )
    return (
        F.when(is_alarming(state, alarm_code), "alarm")
        .when(out_of_range, "warning")
        .when(state == "IDLE", "idle")
        .otherwise("normal")
    )


def business_labels(
    machine_type: Column,
    temperature: Column,
    vibration: Column,
    state: Column,
    alarm_code: Column,
) -> Column:
    """Return an event's applicable temperature, alarm and vibration labels, in that order."""
    cold_label = (
        F.when(temperature < COLD_MIN_C, "too_cold")
        .when(temperature > COLD_MAX_C, "too_hot")
        .otherwise("in_range")
    )
    temperature_label = F.when(is_cold_machine(machine_type), cold_label).otherwise(
        "process_temperature"
    )
    alarm_label = F.concat(
        F.lit("alarm:"), F.coalesce(null_if_empty(alarm_code), F.lit("none"))
    )
    return F.array_compact(
        F.array(
            F.when(temperature.isNotNull(), temperature_label),
            F.when(is_alarming(state, alarm_code), alarm_label),
            F.when(vibration >= HIGH_VIBRATION_MM_S, "high_vibration"),
        )
    )
