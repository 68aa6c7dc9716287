"""Helpers for reading, sampling and writing document tables."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimewatch.session import estimate_input_bytes, create_run_folder
from rimewatch.sources.folders import Folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_FILE_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**19


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents.parquet`` of a folder, dealt out if it is too small to be split."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition small inputs to improve parallelism; return larger inputs unchanged."""
    input_bytes = estimate_input_bytes(docs)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < cores * _MIN_FILE_SPLIT_BYTES
        else docs
    )


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts by hash, independent of partitioning."""
    text_hash = F.xxhash64("text")
    return (
        docs.select(sanitize_text().alias("text"))
        .where(F.pmod(text_hash, F.lit(max(docs.count(), 1))) < 2 * sample_size)
        .distinct()
        .orderBy(text_hash, "text")
        .limit(sample_size)
    )


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize rows as Parquet in shared storage so they survive executor loss."""
    return Folder(
        rows.sparkSession, create_run_folder(rows.sparkSession, name)
    ).write_parquet(rows)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting columns of the same name."""
    temp_col = temp_column_name()
    with_struct = rows.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def unwrap_row(rows: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, which replace fields of the same name.

    Operators wrap their input in this struct to avoid name collisions with temporary columns.
    """
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in fields), *added_cols
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"
