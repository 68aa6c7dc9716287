"""Parquet tables with three write modes: overwrite, append and upsert.

Every change is an ordinary Spark write to a staging folder, committed by a single rename. Commits
are atomic for readers, an interrupted job leaves no visible output, and files are never modified or
deleted. A change can be named, which makes micro-batch retries idempotent: a name that is already
committed is not applied again. Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimewatch.functions.times import utc_date
from rimewatch.operators.joins import (
    BROADCAST_FINGERPRINTS,
    broadcast_if_measured_small,
    diff_by_key,
    join_groups,
    keys_to_check,
    anti_join,
)
from rimewatch.operators.rows import (
    first_per_key,
    repartition_for_write,
    build_partition_filter,
)
from rimewatch.session import materialize
from rimewatch.sources.folders import Folder

KEY_BUCKETS = 64
ROWS_PER_MERGED_FILE = 2_000_000

# Spark's readers skip names that start with an underscore.
_INDEX = "_index"
_MERGES = "_merges"
_CONTENTS_FILE = "_contents.json"
_PART = "table_part"


def generate_change_name() -> str:
    """Generate a unique name for a change that is not a retry."""
    return f"run-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class VersionedTable:
    """A table that is overwritten in full. The highest ``version=N`` folder is current."""

    folder: Folder

    def versions(self) -> list[Folder]:
        """List the published versions, oldest first. All but the latest may be expired."""
        return [self.folder / name for name in self.folder.names("version=")]

    def current(self) -> Folder:
        """Return the folder of the current version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing is published in {self.folder.path}")
        return versions[-1]

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.current().read_parquet()

    def next_name(self) -> str:
        """Return the folder name of the next version."""
        names = self.folder.names("version=")
        number = int(names[-1].removeprefix("version=")) + 1 if names else 1
        return f"version={number:08d}"

    def publish(self, staging_dir: Folder) -> Folder:
        """Commit a staging folder as the current version."""
        version = self.folder / self.next_name()
        staging_dir.move_to(version)
        return version

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with a new version and return the stored rows."""
        staging_dir = self.folder.staging()
        staging_dir.write_parquet(df, partition_by)
        return self.publish(staging_dir).read_parquet(df.schema)


@dataclass(frozen=True)
class Contents:
    """The manifest that a compaction writes for readers.

    ``holders`` maps every partition folder compacted so far to the compaction that contains its
    current rows, or to null if it is now empty. ``loads`` lists the loads already compacted.
    """

    holders: Mapping[str, str | None] = field(default_factory=dict)
    loads: Sequence[str] = ()

    @classmethod
    def of_latest(cls, compactions: Sequence[Folder]) -> "Contents":
        """Read the latest compaction's manifest, or return an empty one if there is none."""
        if not compactions:
            return cls()
        return cls(**json.loads((compactions[-1] / _CONTENTS_FILE).read_bytes()))

    def paths(self, root: Folder) -> list[str]:
        """Return the current paths of the compacted partitions under ``root``."""
        return [
            (root / version / part).path
            for part, version in self.holders.items()
            if version
        ]

    def store(self, staging_dir: Folder) -> None:
        """Write the manifest to the staging folder so that it is committed with the data."""
        (staging_dir / _CONTENTS_FILE).write_bytes(json.dumps(asdict(self)).encode())


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one ``load=<name>`` folder per write.

    ``history`` holds earlier rows stored elsewhere, which are included in the table without being
    copied. ``spark.read.parquet`` on the folder reads all loads that have not been expired.

    With a ``unique_key`` and one partition column, each load also stores an index of 64-bit key
    hashes (fingerprints). Key lookups read the index first and scan only the matching partitions.
    """

    folder: Folder
    partition_by: Sequence[str] = ()
    history: DataFrame | None = field(default=None, compare=False)
    unique_key: str | None = None

    def exists(self) -> bool:
        """Return whether the table has a history or any loads."""
        return self.history is not None or self.has_loads()

    def has_loads(self) -> bool:
        """Return whether any load has ever been committed."""
        return bool(self.folder.names("load=") or self._merges.versions())

    def loaded(self) -> DataFrame:
        """Read all loads, compacted or not, excluding the history."""
        schema, manifest = self._schema(), self._merged()
        if not manifest.loads:
            return self.folder.read_parquet(schema)
        return self._rows(manifest, self._unmerged(manifest)).select(*schema.names)

    def read(self) -> DataFrame:
        """Read the whole table, using the history's columns if there is a history."""
        if self.history is None:
            return self.loaded()
        if not self.has_loads():
            return self.history
        return self.history.unionByName(self.loaded().select(*self.history.columns))

    def with_origins(self) -> DataFrame:
        """Read all loads with lineage columns: each row's source ``load`` and current ``file``."""
        manifest = self._merged()
        return self._rows(manifest, self._unmerged(manifest))

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append the rows unless the named load was already committed; return its stored rows."""
        load_dir = self.folder / f"load={name}"
        if not load_dir.exists():
            if name in self._merged().loads:
                return (
                    self.with_origins().where(F.col("load") == name).select(*df.columns)
                )
            if self.partition_by:
                df = repartition_for_write(df, self.partition_by)
            staging_dir = self.folder.staging()
            written_df = staging_dir.write_parquet(df, self.partition_by)
            if self.unique_key:
                self._write_fingerprints(written_df, staging_dir)
            staging_dir.move_to(load_dir)
        return load_dir.read_parquet(df.schema)

    def insert_unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        name: str,
        max_rows: int | None = None,
    ) -> DataFrame:
        """Append the first row for each key not yet in the table; return the stored load.

        Rows are first deduplicated within each task, so a heavily repeated key cannot skew a join.
        """
        new_df = first_per_key(df, keys, order_by)
        if self.exists():
            new_df = anti_join(new_df, self.known_keys(df, keys, max_rows))
        return self.append(new_df, name)

    def known_keys(
        self, df: DataFrame, keys: Sequence[str], max_rows: int | None
    ) -> DataFrame:
        """Return stored keys, including all that match ``df``, with partition pruning."""
        if (
            self.unique_key in keys
            and self.has_loads()
            and not {*self.partition_by} & {*keys}
        ):
            candidates_df = self._with_same_fingerprints(df, max_rows)
            return keys_to_check(candidates_df, df, keys, max_rows)
        stored_df = self.read()
        for column in {*self.partition_by} & {*keys}:
            stored_df = stored_df.where(build_partition_filter(df, column))
        return keys_to_check(stored_df, df, keys, max_rows)

    def merge_loads(self, rows_per_file: int = ROWS_PER_MERGED_FILE) -> list[str]:
        """Compact the partitions that have uncompacted loads and return the partition names.

        The new files replace the loads atomically once their row counts are verified. Compacted
        loads may then be expired; retrying one is still a no-op.
        """
        (column,), manifest = self.partition_by, self._merged()
        loads = self._unmerged(manifest)
        if not loads:
            return []
        new_df = self._rows(Contents(), loads)
        partition_filter = build_partition_filter(new_df, column, limit=None)
        df = self._rows(manifest, []).where(partition_filter).union(new_df).drop("file")
        counts = materialize(df.groupBy(column).count())
        file_count = F.ceil(F.col("count") / rows_per_file).alias("_files")
        file_counts = broadcast_if_measured_small(counts.select(column, file_count))
        salt = F.pmod(F.xxhash64(self.unique_key or F.struct(*df.columns)), "_files")
        output_df = (
            join_groups(df, file_counts, [column])
            .repartition(column, salt)
            .drop("_files")
        )

        staging_dir = self._merges.folder.staging()
        written_df = staging_dir.write_parquet(output_df, [column])
        if not diff_by_key(
            counts, written_df.groupBy(column).count(), [column]
        ).isEmpty():
            raise OSError(
                f"the merged files in {staging_dir.path} do not hold the rows of their loads"
            )
        if self.unique_key:
            self._write_fingerprints(new_df, staging_dir)
        compacted = dict.fromkeys(
            staging_dir.names(f"{column}="), self._merges.next_name()
        )
        Contents({**manifest.holders, **compacted}, [*manifest.loads, *loads]).store(
            staging_dir
        )
        self._merges.publish(staging_dir)
        return list(compacted)

    @property
    def _merges(self) -> VersionedTable:
        return VersionedTable(self.folder / _MERGES / "table")

    def _merged(self) -> Contents:
        return Contents.of_latest(self._merges.versions())

    def _unmerged(self, manifest: Contents) -> list[str]:
        loads = {name.removeprefix("load=") for name in self.folder.names("load=")}
        return sorted(loads.difference(manifest.loads))

    def _schema(self) -> StructType:
        if loads := self.folder.names("load="):
            return (self.folder / loads[0]).schema()
        return StructType(
            [f for f in self._merges.current().schema() if f.name != "load"]
        )

    def _rows(self, manifest: Contents, loads: Sequence[str]) -> DataFrame:
        schema = self._schema().add("load", "string")

        def read_paths(root: Folder, paths: list[str]) -> DataFrame:
            reader = root.spark.read.schema(schema)
            df = (reader.option("basePath", root.path) if paths else reader).parquet(
                *paths
            )
            return df.select(*schema.names, F.col("_metadata.file_path").alias("file"))

        load_paths = [(self.folder / f"load={name}").path for name in loads]
        merges = self._merges.folder
        return read_paths(merges, manifest.paths(merges)).union(
            read_paths(self.folder, load_paths)
        )

    def _fingerprints_of(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.xxhash64(self.unique_key).alias("fingerprint"), *self.partition_by
        )

    def _write_fingerprints(self, df: DataFrame, staging_dir: Folder) -> None:
        self._fingerprints_of(df).hint("rebalance").write.parquet(
            (staging_dir / _INDEX / "keys").path
        )

    def _with_same_fingerprints(self, df: DataFrame, max_rows: int | None) -> DataFrame:
        """Read the partitions that share at least one key fingerprint with ``df``."""
        lookup_df = df.select(F.xxhash64(self.unique_key).alias("fingerprint"))
        if max_rows is not None and max_rows <= BROADCAST_FINGERPRINTS:
            lookup_df = F.broadcast(lookup_df)

        def prune_partitions(
            stored_df: DataFrame, fingerprints: DataFrame
        ) -> DataFrame:
            matched_df = fingerprints.join(lookup_df, "fingerprint", "left_semi")
            return stored_df.where(
                build_partition_filter(matched_df, *self.partition_by)
            )

        loaded_df = prune_partitions(self.loaded(), self._loaded_fingerprints())
        if self.history is None:
            return loaded_df
        history_df = prune_partitions(self.history, self._history_fingerprints())
        return history_df.unionByName(loaded_df.select(*history_df.columns))

    def _loaded_fingerprints(self) -> DataFrame:
        """Read the fingerprints of all loads, computing them for loads that have no index."""
        loads = set(self._unmerged(self._merged()))
        with_index = self.folder.names_holding("load=", _INDEX)
        indexed = loads.intersection(name.removeprefix("load=") for name in with_index)
        computed_df = self._fingerprints_of(
            self._rows(Contents(), sorted(loads - indexed))
        )
        folders = [
            *self._merges.versions(),
            *(self.folder / f"load={name}" for name in indexed),
        ]
        paths = [(folder / _INDEX / "keys").path for folder in folders]
        return computed_df.union(
            self.folder.spark.read.schema(computed_df.schema).parquet(*paths)
        )

    def _history_fingerprints(self) -> DataFrame:
        """Return the history's fingerprints, stored on first use and keyed by its input files."""
        computed_df = self._fingerprints_of(self.history)
        files = sorted(self.history.inputFiles())
        if not files:
            return computed_df
        index_dir = (
            self.folder / _INDEX / uuid.uuid5(uuid.NAMESPACE_URL, "\n".join(files)).hex
        )
        if not index_dir.exists():
            staging_dir = (self.folder / _INDEX).staging()
            staging_dir.write_parquet(computed_df)
            staging_dir.move_to(index_dir)
        return index_dir.read_parquet()


class Revision(NamedTuple):
    """A keyed table commit: the initial ``full`` load, a ``delta`` or a ``fold`` (compaction)."""

    number: int
    kind: str
    name: str

    @classmethod
    def parse(cls, folder_name: str) -> "Revision":
        """Parse a revision from its folder name."""
        number, kind, name = folder_name.removeprefix("revision=").split("-", 2)
        return cls(int(number), kind, name)

    @property
    def folder_name(self) -> str:
        """The folder name, zero-padded so that it sorts by revision number."""
        return f"revision={self.number:010d}-{self.kind}-{self.name}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where a change writes only the affected rows.

    Each change is a ``revision=<number>-<kind>-<name>`` folder, and a key's latest revision wins.
    Every ``max_revisions`` changes, the deltas are compacted into the partitions they affect, which
    bounds read amplification. Other partitions are not rewritten. Partitions are days if
    ``dated_by`` is set (to a column that never changes for a key), and key hash buckets otherwise.
    """

    folder: Folder
    keys: Sequence[str]
    max_revisions: int = 24
    dated_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has any revisions."""
        return bool(self._revisions())

    def has_change(self, name: str) -> bool:
        """Return whether a change with this name has been committed."""
        return any(revision.name == name for revision in self._revisions())

    def read(self) -> DataFrame:
        """Read the current rows. Only uncompacted deltas are ranked; the rest is just filtered."""
        revisions = self._revisions()
        if not revisions:
            raise FileNotFoundError(f"nothing is stored in {self.folder.path}")
        df = self._settled(revisions)
        changes = self._unfolded(revisions, df.schema)
        if changes is not None:
            df = self._without(df, changes).unionByName(changes)
        return df.where(~F.col("is_removed")).drop("is_removed")

    def upsert(self, df: DataFrame, name: str | None = None) -> None:
        """Insert the rows, replacing any stored row with the same key."""
        self._write(df.withColumn("is_removed", F.lit(False)), name)

    def sync(
        self, df: DataFrame, scope: DataFrame | None = None, name: str | None = None
    ) -> None:
        """Replace the stored rows in ``scope`` (the whole table by default) with ``df``.

        Only the diff is written: inserts, updates and tombstones for deleted keys.
        """
        if not self.exists():
            self.upsert(df, name)
            return
        diff_df = diff_by_key(self.read() if scope is None else scope, df, self.keys)
        latest_df = diff_df.withColumn("row", F.coalesce("new", "old"))
        self._write(
            latest_df.select("row.*", F.col("new").isNull().alias("is_removed")), name
        )

    def accumulate(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Callable[[str], Column]],
        name: str,
    ) -> None:
        """Merge ``df`` (one row per key) into the stored rows using per-column ``aggregates``."""
        if self.exists():
            existing_df = join_groups(
                self.read(), df.select(*self.keys), self.keys, "left_semi"
            )
            df = (
                existing_df.unionByName(df)
                .groupBy(*self.keys)
                .agg(
                    *(
                        agg_fn(column).alias(column)
                        for column, agg_fn in aggregates.items()
                    )
                )
                .select(*df.columns)
            )
        self.upsert(df, name)

    def _write(self, changes: DataFrame, name: str | None) -> None:
        if name and self.has_change(name):
            return
        revisions = self._revisions()
        should_compact = len(self._deltas(revisions)) + 1 >= self.max_revisions
        kind = "full" if not revisions else "fold" if should_compact else "delta"
        number = revisions[-1].number + 1 if revisions else 1
        target = Revision(number, kind, name or generate_change_name()).folder_name
        staging_dir = self.folder.staging()
        if kind == "fold":
            self._fold(revisions, changes, staging_dir, target)
        else:
            staging_dir.write_parquet(changes)
        staging_dir.move_to(self.folder / target)

    def _fold(
        self,
        revisions: Sequence[Revision],
        changes: DataFrame,
        staging_dir: Folder,
        target: str,
    ) -> None:
        """Compact the partitions affected by these changes or by any uncompacted delta."""
        if (pending_changes := self._unfolded(revisions, changes.schema)) is not None:
            changes = self._without(pending_changes, changes).unionByName(changes)
        part_expr = self._part(changes)
        affected_ids = {
            part_id for (part_id,) in changes.select(part_expr).distinct().collect()
        }
        df = self._without(self._settled(revisions, affected_ids), changes).unionByName(
            changes
        )
        active_df = df.where(~F.col("is_removed")).withColumn(_PART, part_expr)
        staging_dir.write_parquet(repartition_for_write(active_df, [_PART]), [_PART])
        cleared = dict.fromkeys(f"{_PART}={part_id}" for part_id in affected_ids)
        compacted = dict.fromkeys(staging_dir.names(_PART), target)
        manifest = Contents.of_latest(self._folders(revisions, "fold"))
        Contents({**manifest.holders, **cleared, **compacted}).store(staging_dir)

    def _settled(
        self, revisions: Sequence[Revision], part_ids: set[int] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) as of the last compaction."""
        base_df = self._folders(revisions, "full")[-1].read_parquet()
        locations = Contents.of_latest(self._folders(revisions, "fold")).holders
        compacted = {int(name.partition("=")[2]): name for name in locations}
        if part_ids is not None:
            base_df = base_df.where(
                self._part(base_df).isin(part_ids - compacted.keys())
            )
            locations = {
                compacted[i]: locations[compacted[i]]
                for i in part_ids & compacted.keys()
            }
        elif compacted:
            base_df = base_df.where(~self._part(base_df).isin(*compacted))
        paths = Contents(locations).paths(self.folder)
        if not paths:
            return base_df
        return base_df.union(
            self.folder.spark.read.schema(base_df.schema).parquet(*paths)
        )

    def _unfolded(
        self, revisions: Sequence[Revision], schema: StructType
    ) -> DataFrame | None:
        """Return each key's latest change since the last compaction, or None if no deltas exist."""
        paths = [
            (self.folder / delta.folder_name).path for delta in self._deltas(revisions)
        ]
        if not paths:
            return None
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        changes = reader.parquet(*paths)
        return first_per_key(changes, self.keys, [F.desc("revision")]).drop("revision")

    def _part(self, df: DataFrame) -> Column:
        if self.dated_by is None:
            return F.pmod(F.xxhash64(*self.keys), F.lit(KEY_BUCKETS))
        is_date = dict(df.dtypes)[self.dated_by] == "date"
        day = F.col(self.dated_by) if is_date else utc_date(self.dated_by)
        return F.coalesce(F.unix_date(day), F.lit(0))

    def _without(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        return join_groups(df, changes.select(*self.keys), self.keys, "left_anti")

    def _revisions(self) -> list[Revision]:
        return list(map(Revision.parse, self.folder.names("revision=")))

    def _folders(self, revisions: Sequence[Revision], kind: str) -> list[Folder]:
        return [self.folder / rev.folder_name for rev in revisions if rev.kind == kind]

    def _deltas(self, revisions: Sequence[Revision]) -> list[Revision]:
        return list(
            takewhile(lambda revision: revision.kind == "delta", reversed(revisions))
        )
