"""Run vectorized functions on executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import rimewatch
from rimewatch.llm.arrays.ragged import split_by_size
from rimewatch.llm.corpus import with_struct_fields
from rimewatch.session import create_run_folder
from rimewatch.sources.folders import Folder

# Batch size limit, in bytes for text and in elements for lists.
BATCH_SIZE = 4 * 2**20

BatchFunction = Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray | list]]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_UPLOAD_LOCK = Lock()
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    init_task: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns in ``schema``, computed from a non-null string or array column.

    Each task calls ``init_task`` once and applies the returned function to its batches. Only
    ``input_col`` is serialized to Python; the other columns stay in the JVM.
    """
    configure_executors(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_columns(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_batch = init_task()
        for array in arrays:
            for span in batch_spans(array):
                columns = process_batch(array[span])
                field_arrays = [
                    pa.array(columns[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(field_arrays, fields=fields)
        release_arrow_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    batch_udf = F.arrow_udf(compute_columns, result_type).asNondeterministic()
    return with_struct_fields(df, batch_udf(input_col))


def batch_spans(array: pa.Array) -> list[slice]:
    """Return batch slices for a string or list array. Oversized values are never split."""
    is_nested = pa.types.is_nested(array.type)
    sizes = pc.list_value_length(array) if is_nested else pc.binary_length(array)
    return split_by_size(sizes.to_numpy(), BATCH_SIZE)


def release_arrow_memory() -> None:
    """Release unused Arrow pool memory, which a worker would otherwise retain across jobs."""
    pa.default_memory_pool().release_unused()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a vocabulary, from local disk if present, otherwise via Spark."""
    if Path(path).is_file():
        return Path(path).read_bytes()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to executors and set the Arrow batch size limit if it is not configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_SIZE)
    package_dir = Path(rimewatch.__file__).parent
    with _PACKAGE_UPLOAD_LOCK:
        if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
            return
        target = Folder(spark, create_run_folder(spark, "code")) / "rimewatch-tasks.zip"
        target.write_bytes(_zip_package(package_dir))
        spark.sparkContext.addPyFile(target.path)
        _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
