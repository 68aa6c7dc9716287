"""Folder operations for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's readers skip names that start with an underscore.
_SCHEMA_FILE = "_schema.ddl"
_STAGING = "_staging"


@dataclass(frozen=True)
class Folder:
    """A path bound to a SparkSession; ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use outside Spark."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def names(self, prefix: str) -> list[str]:
        """List sorted entry names that start with ``prefix``; empty if the folder is missing."""
        if not self.exists():
            return []
        entries = self._paths(self._file_system.listStatus(self._hadoop_path))
        names = (path.rpartition("/")[2] for path in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def names_holding(self, prefix: str, child_name: str) -> list[str]:
        """List sorted names of subfolders that start with ``prefix`` and have a ``child_name`` entry."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        pattern = Folder(self.spark, escaped_path) / f"{prefix}*" / child_name
        entries = self._paths(self._file_system.globStatus(pattern._hadoop_path))
        return sorted(
            path.split("/")[-2] for path in entries if path.endswith(f"/{child_name}")
        )

    def staging(self) -> "Folder":
        """Return a unique staging subfolder, hidden from readers until it is moved into place."""
        return self / _STAGING / uuid.uuid4().hex

    def move_to(self, target: "Folder") -> None:
        """Rename this folder; the target must not exist yet."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_parquet(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet to this folder, which must not exist yet, and read it back.

        The schema is saved in a sidecar file because an empty partitioned table has no data files.
        """
        df.write.partitionBy(*partition_by).parquet(self.path)
        (self / _SCHEMA_FILE).write_bytes(df.schema.toNullable().toDDL().encode())
        return self.read_parquet(df.schema)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not exist yet."""
        output_stream = self._file_system.create(self._hadoop_path, False)
        try:
            output_stream.write(content)
        finally:
            output_stream.close()

    def read_bytes(self) -> bytes:
        """Read the full contents of the small file at this path."""
        input_stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(input_stream.readAllBytes())
        finally:
            input_stream.close()

    def schema(self) -> StructType:
        """Return the schema saved by ``write_parquet``."""
        return StructType.fromDDL((self / _SCHEMA_FILE).read_bytes().decode())

    def read_parquet(self, schema: StructType | None = None) -> DataFrame:
        """Read this folder as Parquet with the given schema, defaulting to the saved one."""
        schema = schema or self.schema()
        quoted_columns = (
            "`{}`".format(name.replace("`", "``")) for name in schema.names
        )
        return self.spark.read.schema(schema).parquet(self.path).select(*quoted_columns)

    def _paths(self, file_statuses) -> list[str]:
        # Fetch the listing as one string: thousands of per-entry Py4J calls would take seconds.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(file_statuses)
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return listing.strip("{}").split(",")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
