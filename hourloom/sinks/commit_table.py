"""A versioned Parquet table with atomic commits, for upserts and exactly-once streaming."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Container, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourloom.filesystem import (
    NO_CHECKSUM_CONF,
    create_file,
    exists,
    list_folder,
    read_file,
)
from hourloom.functions.numbers import DAY_MS
from hourloom.operators.joins import latest_per_key, skew_join


def partition_by_week(date_col: str) -> str:
    """Return a SQL expression that partitions a date column by week, starting on Monday."""
    return f"floor((unix_date({date_col}) + 3) / 7)"


def partition_by_week_ms(epoch_ms_col: str) -> str:
    """Return a SQL expression that partitions epoch milliseconds by UTC week, starting on Monday. Null counts as 0."""
    return f"floor((coalesce({epoch_ms_col}, 0) / {DAY_MS} + 3) / 7)"


def partition_by_hash(key: str, num_buckets: int = 16) -> str:
    """Return a SQL expression that hash-partitions `key` into `num_buckets` buckets."""
    return f"pmod(xxhash64({key}), {num_buckets})"


class TableSpec(NamedTuple):
    """A CommitTable definition shared by its writer and readers. `schema` is DDL; `part` is a SQL partition expression."""

    name: str
    schema: str
    keys: Sequence[str] = ()
    part: str | None = None


class CommitTable:
    """A table whose commits write a new directory per changed partition, then a versioned manifest of live directories.

    An interrupted write leaves the previous version readable, and recommitting the latest `version` is a no-op, which
    makes micro-batch replay idempotent. Readers scan only the partitions they request. A partition that reaches
    `compact_every` directories is compacted into one, so the cost of a batch does not grow with the commit history.
    Files are never deleted. Only one writer at a time is supported.

    A table with `keys` holds one row per key and supports `merge`; a table without keys supports only `append`.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, compact_every: int = 8
    ) -> None:
        self.spark = spark
        self.path = f"{root}/{spec.name}"
        self.schema = StructType.fromDDL(spec.schema)
        self.columns = self.schema.names
        self.keys = list(spec.keys)
        self.part = spec.part or ("0" if self.keys else None)
        self.compact_every = compact_every

    def has_version(self, version: int) -> bool:
        """Return whether `version` has been committed."""
        return exists(self.spark, self._list_path(version))

    def next_version(self) -> int:
        """Return the number of commits. Versions are contiguous, so a binary search avoids a directory listing."""
        upper_bound = 1
        while self.has_version(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda version: not self.has_version(version),
        )

    def parts_of(self, df: DataFrame) -> set[int]:
        """Collect the partition IDs of `df`. The result size is bounded by the date range or the bucket count."""
        return set(df.agg(F.collect_set(F.expr(self.part))).first()[0])

    def parts_changed(self, version: int) -> set[int]:
        """Return the partitions written by commit `version`."""
        old_manifest = self._folders(version)
        return {
            part
            for part, dirs in self._folders(version + 1).items()
            if dirs != old_manifest.get(part)
        }

    def read(
        self, before: int | None = None, parts: Container[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version `before`, optionally pruned to partitions `parts`.

        Later commits do not affect the result.
        """
        manifest = self._folders(self.next_version() if before is None else before)
        partition_dirs = [
            dirs for part, dirs in manifest.items() if parts is None or part in parts
        ]
        return self._current(partition_dirs).select(*self.columns)

    def read_across(
        self, version: int, parts: Container[int] | None = None
    ) -> DataFrame:
        """Return rows flagged by whether they exist before (`was`) and after (`remains`) the merge at `version`.

        Rows unaffected by the merge appear once, so comparing the two snapshots takes a single table scan.
        """
        old_manifest = self._folders(version)
        snapshot_df = self._current(
            [
                dirs
                for part, dirs in old_manifest.items()
                if parts is None or part in parts
            ]
        )
        new_manifest = self._folders(version + 1)
        changes_df = self._scan(
            new_manifest[part][-1]
            for part in self.parts_changed(version)
            if parts is None or part in parts
        )
        join_keys = ["_part", *self.keys]
        changed_keys_df = changes_df.select(
            *join_keys, F.lit(False).alias("remains")
        ).distinct()
        old_df = skew_join(
            snapshot_df, changed_keys_df, join_keys, nulls_match=True
        ).fillna({"remains": True})
        new_df = changes_df.filter("_present").withColumns(
            {"was": F.lit(False), "remains": F.lit(True)}
        )
        return (
            old_df.withColumn("was", F.lit(True))
            .unionByName(new_df)
            .select(*self.columns, "was", "remains")
        )

    def create(self, df: DataFrame) -> None:
        """Commit `df` as the first version, unless the table already exists."""
        self._commit(self._marked(df), 0)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows to a table without keys. With no partition expression, consecutive commits share a partition."""
        if self.keys:
            raise ValueError("a table with keys takes merge, not append")
        version = self._version_for(version)
        self._commit(
            self._marked(df, self.part or str(version // self.compact_every)), version
        )

    def merge(
        self,
        upserts_df: DataFrame,
        deletes_df: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply `deletes_df` and then `upserts_df` in a single commit. Keys in `upserts_df` must be unique.

        If an upsert moves a row to another partition, the existing row must be included in `deletes_df`.
        """
        if not self.keys:
            raise ValueError("a table without keys takes append, not merge")
        changes_df = self._marked(upserts_df)
        if deletes_df is not None:
            tombstones_df = deletes_df.select(
                *self.keys,
                F.expr(self.part).alias("_part"),
                F.lit(False).alias("_present"),
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(changes_df, self._version_for(version))

    def _marked(self, df: DataFrame, part: str | None = None) -> DataFrame:
        metadata_cols = {
            "_part": F.expr(part or self.part).cast("long"),
            "_present": F.lit(True),
        }
        return df.select(*self.columns).to(self.schema).withColumns(metadata_cols)

    def _current(self, parts: list[list[str]]) -> DataFrame:
        """Read the live rows from each partition's directories. Only partitions with changes are merged on read."""
        changed_partitions = [dirs for dirs in parts if self.keys and len(dirs) > 1]
        if not changed_partitions:
            return self._scan(directory for dirs in parts for directory in dirs).filter(
                "_present"
            )
        join_keys = ["_part", *self.keys]
        base_df = self._scan(dirs[0] for dirs in changed_partitions)
        changes_df = self._scan(
            directory for dirs in changed_partitions for directory in dirs[1:]
        )
        return (
            self._scan(dirs[0] for dirs in parts if len(dirs) == 1)
            .unionByName(
                skew_join(
                    base_df,
                    changes_df.select(*join_keys),
                    join_keys,
                    "left_anti",
                    nulls_match=True,
                )
            )
            .unionByName(
                latest_per_key(
                    changes_df,
                    join_keys,
                    F.col("_version") * 2 + F.col("_present").cast("long"),
                )
            )
            .filter("_present")
        )

    def _scan(self, dirs: Iterable[str]) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema))
            .add("_part", "long")
            .add("_present", "boolean")
            .add("_version", "long")
        )
        paths = [f"{self.path}/{directory}" for directory in dirs]
        return (
            self.spark.read.schema(storage_schema).parquet(*paths)
            if paths
            else self.spark.range(0).limit(0).to(storage_schema)
        )

    def _worth_compacting(self, dirs: list[str]) -> bool:
        return len(dirs) >= self.compact_every

    def _commit(self, changes_df: DataFrame, version: int) -> None:
        if self.has_version(version):
            return
        manifest = self._folders(version)
        partitions_to_compact = [
            manifest.pop(part)
            for part, dirs in list(manifest.items())
            if self._worth_compacting(dirs)
        ]
        for df in (
            [self._current(partitions_to_compact), changes_df]
            if partitions_to_compact
            else [changes_df]
        ):
            commit_dir = f"{version:012d}-{uuid.uuid4().hex}"
            versioned_df = df.withColumns(
                {"_version": F.lit(version).cast("long"), "part": F.col("_part")}
            )
            writer = versioned_df.hint("rebalance", "part").write.options(
                **NO_CHECKSUM_CONF
            )
            writer.partitionBy("part").parquet(f"{self.path}/{commit_dir}")
            for directory in list_folder(self.spark, f"{self.path}/{commit_dir}"):
                if directory.startswith("part="):
                    manifest.setdefault(
                        int(directory.removeprefix("part=")), []
                    ).append(f"{commit_dir}/{directory}")
        create_file(self.spark, self._list_path(version), json.dumps(manifest).encode())

    def _version_for(self, requested_version: int | None) -> int:
        next_version = self.next_version()
        # Only the latest batch is ever replayed. Silently skipping older versions would drop their new rows.
        if requested_version is not None and requested_version < next_version - 1:
            raise ValueError(
                f"{self.path} is past version {requested_version}; was its stream's checkpoint lost?"
            )
        if requested_version is not None and requested_version > next_version:
            raise ValueError(
                f"{self.path} lacks versions below {requested_version}; was the table lost?"
            )
        return next_version if requested_version is None else requested_version

    def _list_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:012d}.json"

    def _folders(self, before: int) -> dict[int, list[str]]:
        """Load the manifest of version `before - 1`, which maps each partition to its directories, oldest first."""
        manifest = (
            json.loads(read_file(self.spark, self._list_path(before - 1)))
            if before
            else {}
        )
        return {int(part): dirs for part, dirs in manifest.items()}
