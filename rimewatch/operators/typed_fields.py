"""Cast parsed JSON fields to typed columns without raising on invalid values."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.numbers import parse_number
from rimewatch.functions.strict_json import JsonFields
from rimewatch.functions.text import any_of
from rimewatch.functions.times import parse_timestamp


@dataclass(frozen=True)
class TypedField:
    """A column's source JSON field, SQL type and nullability."""

    document: JsonFields
    key: str
    data_type: str = "string"
    required: bool = False

    def value(self) -> Column:
        """Return the field cast to ``data_type``, or null if it is unset or invalid."""
        text = self.document.scalar_text(self.key)
        match self.data_type:
            case "string":
                return text
            case "timestamp":
                return parse_timestamp(text)
            case "boolean":
                return F.when(text.isin("true", "false"), text == "true")
            case numeric_type:
                return parse_number(text, numeric_type)


def with_typed_fields(
    df: DataFrame,
    fields: Mapping[str, TypedField],
    fallbacks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add one typed column per field, plus the ``has_unfit_value`` validation flag.

    Null values are filled from ``fallbacks``. A row is flagged if any column is still null even
    though its field is set or required.
    """
    values = {name: field.value() for name, field in fields.items()}
    for name, fallback in (fallbacks or {}).items():
        values[name] = F.coalesce(values[name], fallback.cast(fields[name].data_type))
    invalid_flags = (
        F.col(name).isNull()
        & (F.lit(field.required) | field.document.is_set(field.key))
        for name, field in fields.items()
    )
    return df.withColumns(values).withColumn("has_unfit_value", any_of(invalid_flags))
