"""Run small queries concurrently, since Spark query planning dominates their runtime."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from rimewatch.queries.registry import get_named_queries

CONCURRENT_QUERIES = 4


@contextmanager
def running(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the queries and yield their futures by name; cancel any not yet started on exit."""

    def run_query(name: str) -> pa.Table:
        return get_named_queries()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    try:
        yield {name: pool.submit(run_query, name) for name in dict.fromkeys(names)}
    finally:
        pool.shutdown(cancel_futures=True)
