"""Join and validate batches and products, and apply product storage temperature ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.thermal import range_status
from rimewatch.operators.joins import broadcast_if_small

LOADED = "loaded"


def with_product(df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Join product columns on ``product_code``, dropping rows with no matching product."""
    return df.join(broadcast_if_small(products_df), "product_code")


def in_transit(batches_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return in-transit batches with their required storage temperature range."""
    return with_product(
        batches_df.where(F.col("status") == "IN_TRANSIT"), products_df
    ).select(
        "batch_id",
        "product_code",
        "product_name",
        "temp_min_c",
        "temp_max_c",
        "expiry_date",
    )


def product_status() -> Column:
    """Classify ``temperature_c`` against the product's storage range."""
    return range_status(
        F.col("temperature_c"), F.col("temp_min_c"), F.col("temp_max_c")
    )


def qualify_by_product(
    raw_df: DataFrame, batches_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Classify readings of known batches by the product's range instead of the machine's rule."""
    return with_product(
        raw_df.join(broadcast_if_small(batches_df), "batch_id"), products_df
    ).select(
        "raw_hash",
        "event_time",
        F.col("machine_id").alias("sensor_id"),
        "batch_id",
        "product_code",
        "temperature_c",
        "temp_min_c",
        "temp_max_c",
        product_status().alias("temperature_status"),
    )


def validate_products(products_df: DataFrame) -> DataFrame:
    """Add a validation ``outcome``: a product's minimum temperature must be below its maximum."""
    is_valid = F.col("temp_min_c") < F.col("temp_max_c")
    return products_df.withColumn(
        "outcome", F.when(is_valid, LOADED).otherwise("bad_range")
    )


def validate_batches(batches_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add a validation ``outcome``: a batch must reference an existing, valid product."""
    product_outcomes_df = validate_products(products_df).select(
        "product_code", "outcome"
    )
    outcome = (
        F.when(F.col("outcome").isNull(), "unknown_product")
        .when(F.col("outcome") != LOADED, "rejected_product")
        .otherwise(LOADED)
    )
    return batches_df.join(
        broadcast_if_small(product_outcomes_df), "product_code", "left"
    ).select(*batches_df.columns, outcome.alias("outcome"))
