"""Read and write the source tables in a data directory."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hourloom.filesystem import exists, rename
from hourloom.sources.schemas import TABLES


@dataclass(frozen=True)
class Tables:
    """Reads `<data_dir>/<table>.parquet`, a single file or a directory, with the table's declared schema."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return exists(self.spark, self.path(name))

    def create(self, name: str, df: DataFrame) -> None:
        """Create a new table atomically. Existing raw data is never overwritten."""
        staging_path = f"{self.data_dir}/.{name}-{uuid.uuid4().hex}"
        df.select(*TABLES[name].names).write.parquet(staging_path)
        rename(self.spark, staging_path, self.path(name))

    def add_missing(self, name: str, df: DataFrame) -> None:
        """Append rows whose id (the first column) is not yet stored. Rerunning completes an interrupted append."""
        columns = TABLES[name].names
        if self.has(name):
            df = df.join(
                self.read(name).join(df, columns[0], "left_semi"),
                columns[0],
                "left_anti",
            )
        # Committer v2 leaves no committed task files in staging for a later append to pick up as duplicates.
        writer = df.select(*columns).write.option(
            "mapreduce.fileoutputcommitter.algorithm.version", "2"
        )
        writer.parquet(self.path(name), mode="append")

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they arrive."""
        # By default Spark ignores a new file whose modification time is over a week old.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(TABLES[name]).options(**options)
        # The file source rejects a single-file path, but accepts a glob that matches only that path.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def check_schema(self, name: str) -> None:
        """Raise if a declared column has the wrong type or is missing (`read` would fill it with nulls)."""
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        mismatches = [
            f"{column.name} is {actual_types.get(column.name, 'missing')}, expected {column.dataType.simpleString()}"
            for column in TABLES[name]
            if actual_types.get(column.name) != column.dataType.simpleString()
        ]
        if mismatches:
            raise ValueError(
                f"{name} does not have its declared schema: {'; '.join(mismatches)}"
            )
