"""Declarative data quality tests: not null, unique, accepted values and relationships.

Only ``NotNull`` fails on nulls; the other tests ignore them.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.functions.text import any_of
from rimewatch.functions.times import JSON_TIME_OPTIONS
from rimewatch.operators.joins import broadcast_if_small, join_groups
from rimewatch.operators.repeats import find_duplicate_values
from rimewatch.operators.rows import constant_rows

Models = Mapping[str, DataFrame]

TEST_KEY = ("model_name", "column_name", "test_name")


@dataclass(frozen=True)
class DataTest:
    """A constraint on one column of a named model."""

    name: ClassVar[str]
    model: str
    column: str

    def identity(self) -> dict[str, str]:
        """Return the key columns and values that identify this test in results."""
        return dict(zip(TEST_KEY, (self.model, self.column, self.name), strict=True))

    def labels(self) -> list[Column]:
        """Return the test's key as literal columns."""
        return [F.lit(value).alias(key) for key, value in self.identity().items()]


@dataclass(frozen=True)
class RowTest(DataTest, ABC):
    """A test evaluated per row, so all row-level tests of a model can share one scan."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for prepared rows violating the constraint."""

    def prepared(self, df: DataFrame, models: Models) -> DataFrame:
        """Add any helper columns that ``fails`` requires."""
        return df

    def failure_count(self) -> Column:
        """Return an aggregate counting failing rows; subclasses may count values instead."""
        return F.count_if(self.fails())


@dataclass(frozen=True)
class NotNull(RowTest):
    """Fails for each row where the column is null."""

    name = "not_null"

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowTest):
    """Fails for each distinct value that is not in ``accepted``."""

    name = "accepted_values"
    accepted: Sequence[str]

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.accepted)

    def failure_count(self) -> Column:
        return F.count_distinct(F.when(self.fails(), F.col(self.column)))


@dataclass(frozen=True)
class Relationship(RowTest):
    """Fails for each row whose value is missing from the same column of the parent model."""

    name = "relationships"
    parent: str

    def fails(self) -> Column:
        return F.col(self.column).isNotNull() & F.col(self._parent_value).isNull()

    def prepared(self, df: DataFrame, models: Models) -> DataFrame:
        parent_keys_df = (
            models[self.parent]
            .select(F.col(self.column).alias(self._parent_value))
            .distinct()
        )
        join_condition = F.col(self.column) == F.col(self._parent_value)
        return df.join(broadcast_if_small(parent_keys_df), join_condition, "left")

    @property
    def _parent_value(self) -> str:
        return f"_{self.parent}_{self.column}"


@dataclass(frozen=True)
class Unique(DataTest):
    """Fails for each value that occurs more than once."""

    name = "unique"

    def repeats(self, models: Models) -> DataFrame:
        """Return one row per duplicated value."""
        return find_duplicate_values(models[self.model], self.column)


def run_tests(models: Models, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test with its ``failure_count`` and ``status``.

    Each model is scanned once for all its row-level tests, and once more per uniqueness test.
    """
    result_dfs = []
    for df, row_tests in _group_row_tests_by_model(models, tests):
        counts = (
            F.struct(*test.labels(), test.failure_count().alias("failure_count"))
            for test in row_tests
        )
        result_dfs.append(
            df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
        )
    for test in _uniqueness_tests(tests):
        duplicates_df = test.repeats(models)
        result_dfs.append(
            duplicates_df.agg(*test.labels(), F.count("*").alias("failure_count"))
        )
    return reduce(DataFrame.union, result_dfs).withColumn(
        "status", F.when(F.col("failure_count") == 0, "pass").otherwise("fail")
    )


def all_failing_rows(models: Models, tests: Sequence[DataTest]) -> DataFrame:
    """Return the failing rows of all given tests, each serialised as JSON in ``failing_row``."""

    def row_to_json(model_name: str) -> Column:
        options = {"ignoreNullFields": "false", **JSON_TIME_OPTIONS}
        return F.to_json(F.struct(*models[model_name].columns), options).alias(
            "failing_row"
        )

    spark = next(iter(models.values())).sparkSession
    failure_dfs = [
        constant_rows(spark, dict.fromkeys((*TEST_KEY, "failing_row"), "")).limit(0)
    ]
    for df, row_tests in _group_row_tests_by_model(models, tests):
        failed_tests = F.array(
            *(F.when(test.fails(), F.struct(*test.labels())) for test in row_tests)
        )
        failure_dfs.append(
            df.where(any_of(test.fails() for test in row_tests)).select(
                F.inline(F.array_compact(failed_tests)), row_to_json(row_tests[0].model)
            )
        )
    for test in _uniqueness_tests(tests):
        df = join_groups(
            models[test.model], test.repeats(models), [test.column], "left_semi"
        )
        failure_dfs.append(df.select(*test.labels(), row_to_json(test.model)))
    return reduce(DataFrame.union, failure_dfs)


def _group_row_tests_by_model(
    models: Models, tests: Sequence[DataTest]
) -> Iterator[tuple[DataFrame, list[RowTest]]]:
    """Yield the prepared DataFrame and row-level tests of each model that has any."""
    for name, df in models.items():
        if row_tests := [
            test for test in tests if test.model == name and isinstance(test, RowTest)
        ]:
            for test in row_tests:
                df = test.prepared(df, models)
            yield df, row_tests


def _uniqueness_tests(tests: Sequence[DataTest]) -> list[Unique]:
    return [test for test in tests if isinstance(test, Unique)]
