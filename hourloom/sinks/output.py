"""Read and write a job's datasets in its output directory."""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourloom.filesystem import (
    NO_CHECKSUM_CONF,
    change_suffix,
    exists,
    list_folder,
    get_local_path,
    touch,
)
from hourloom.functions.columns import ColumnOrName
from hourloom.scratch import new_scratch_dir
from hourloom.session import default_settings
from hourloom.sinks.commit_table import CommitTable, TableSpec
from hourloom.sinks.small_files import write_small_files

# Spreadsheet-compatible CSV: escape quotes by doubling them and preserve leading and trailing whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches Spark writer output: data files, partition directories and hidden metadata.
_SPARK_FILE_PATTERN = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")
# Gzip is not splittable, so limit the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def sort_for_output(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Range-partition and sort so that the output files, read in filename order, follow `order_by`."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def _sort_by_partition_columns(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Sort by the partition columns as Spark's writer requires, preserving row order within each directory."""
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    return indexed_df.sortWithinPartitions(*partition_by, "_place").drop("_place")


class Output:
    """Reads and writes named datasets under `root`, which defaults to a new shared scratch directory.

    Writing to an existing name replaces only that dataset, using Spark's overwrite mode. A hidden ownership
    marker next to each dataset records that this class wrote it. The root, and any directory containing
    unmanaged files, is never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_dir(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the dataset `name`."""
        return f"{self.root}/{name}"

    def folder(self, name: str) -> Output:
        """Return an `Output` rooted at a subdirectory, e.g. for one period's datasets."""
        return Output(self.spark, self.path(name))

    def commit_table(self, spec: TableSpec) -> CommitTable:
        """Return a table that is updated in place rather than overwritten."""
        return CommitTable(self.spark, self.root, spec)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        self._save(name, "parquet", df, partition_by)
        return self.read_table(name, df.schema)

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions of a Parquet table whose `partition_col` value appears in `df`."""
        self._save(
            name,
            "parquet",
            df.hint("rebalance", partition_col),
            [partition_col],
            partitionOverwriteMode="dynamic",
        )

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table with its columns in `schema` order."""
        return self._load(name, "parquet", schema).select(*schema.names)

    def write_json(
        self, name: str, df: DataFrame, compressed: bool = False
    ) -> DataFrame:
        """Overwrite a JSON Lines snapshot, optionally gzip-compressed, and read it back."""
        options = {
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timeZone": "UTC",
        }
        self._save(name, "json", df, **options, **(_GZIP_OPTIONS if compressed else {}))
        return self._load(name, "json", df.schema, **options, mode="FAILFAST")

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a CSV report, writing nulls as blank cells and empty strings as `""`.

        Row order is preserved as long as the sort key starts with `partition_by`.
        """
        self._save(name, "csv", df, partition_by, **CSV_DIALECT, **NO_CHECKSUM_CONF)

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV report, replacing nulls in string columns with empty strings."""
        return self._load(
            name, "csv", schema, **CSV_DIALECT, multiLine="true", mode="FAILFAST"
        ).fillna("")

    def read_csv_folders(self, name: str, schema: str) -> DataFrame:
        """Like `read_csv`, but for many small files. Adds a source `file` column instead of the partition columns."""
        # Spark creates one parser per file, and the default input buffer takes megabytes.
        options = {
            **CSV_DIALECT,
            "multiLine": "true",
            "mode": "FAILFAST",
            "inputBufferSize": "16384",
        }
        return self._load_folders(name, "csv", schema, **options).fillna("")

    def write_text(
        self,
        name: str,
        lines_df: DataFrame,
        partition_by: Sequence[str] = (),
        suffix: str = ".txt",
    ) -> None:
        """Overwrite a text report with the single text column of `lines_df`."""
        self._save(name, "text", lines_df, partition_by, **NO_CHECKSUM_CONF)
        # Spark's text writer has no option for the file extension.
        if suffix != ".txt":
            change_suffix(
                self.spark, self.path(name), len(partition_by), ".txt", suffix
            )

    def write_csv_folders(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Like `write_csv`, but for high-cardinality partition columns.

        Each task's rows must be grouped by `partition_by`. Column names in the header are not quoted.
        """
        if get_local_path(self.spark, self.root) is None:
            self.write_csv(
                name, _sort_by_partition_columns(df, partition_by), partition_by
            )
            return
        data_columns = df.drop(*partition_by).columns
        # A SQL string passes thousands of columns to the JVM in a single call.
        row_struct = F.expr(
            f"struct({', '.join(f'`{column}`' for column in data_columns)})"
        )
        self._save_folders(
            name,
            df,
            partition_by,
            F.to_csv(row_struct, CSV_DIALECT),
            ",".join(data_columns),
        )

    def write_line_folders(
        self, name: str, lines_df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Like `write_csv_folders`, but for a single column of preformatted lines that include their headers."""
        if get_local_path(self.spark, self.root) is None:
            self.write_text(
                name,
                _sort_by_partition_columns(lines_df, partition_by),
                partition_by,
                suffix=".csv",
            )
            return
        (line_col,) = lines_df.drop(*partition_by).columns
        self._save_folders(name, lines_df, partition_by, line_col)

    def read_texts(self, name: str) -> DataFrame:
        """Read a report as one row per `file`, with the full contents in `text`."""
        return self._load_folders(name, "text", "text STRING", wholetext="true")

    @property
    def _file_tasks(self) -> int:
        return 4 * self.spark.sparkContext.defaultParallelism

    def _load(
        self, name: str, file_format: str, schema: StructType | str, **options: str
    ) -> DataFrame:
        # Cap listing parallelism; by default Spark starts one task per partition directory.
        parallelism = str(self._file_tasks)
        with default_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return self.spark.read.load(self.path(name), file_format, schema, **options)

    def _load_folders(
        self, name: str, file_format: str, schema: str, **options: str
    ) -> DataFrame:
        df = self._load(
            name, file_format, schema, **options, recursiveFileLookup="true"
        )
        # Spark assumes an open cost of several megabytes per file, so coalesce to avoid many tiny tasks.
        return df.withColumn("file", df["_metadata.file_path"]).coalesce(
            self._file_tasks
        )

    def _save_folders(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        line_col: ColumnOrName,
        header: str | None = None,
    ) -> None:
        """Write to a hidden staging directory, then rename it to the dataset path once all files are complete."""
        path = get_local_path(self.spark, self._claim(name))
        staging_dir = f"{os.path.dirname(path)}/.draft-{uuid.uuid4().hex}"
        partition_path = F.concat_ws(
            "/", *[F.concat(F.lit(f"{column}="), column) for column in partition_by]
        )
        os.mkdir(staging_dir)
        try:
            write_small_files(
                df.select(partition_path, line_col).toDF("folder", "line"),
                staging_dir,
                header,
            )
            if os.path.exists(path):
                empty_df = self.spark.range(0).selectExpr("id", "'' AS line")
                self._save(name, "text", empty_df, ["id"], **_NO_SUCCESS_FILE_OPTIONS)
            touch(self.spark, f"file:{staging_dir}/_SUCCESS")
            os.rename(staging_dir, path)
        except BaseException:
            shutil.rmtree(staging_dir, ignore_errors=True)
            raise

    def _save(
        self,
        name: str,
        file_format: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        writer = df.write.option("partitionOverwriteMode", "static").options(**options)
        writer.partitionBy(*partition_by).save(
            self._claim(name), file_format, mode="overwrite"
        )

    def _claim(self, name: str) -> str:
        """Check that the dataset path contains no unmanaged files, write its ownership marker and return the path."""
        path = self.path(name)
        parent, basename = path.rsplit("/", 1)
        marker_path = f"{parent}/.{basename}.hourloom"
        existing_files = list_folder(self.spark, path)
        if existing_files and not (
            exists(self.spark, marker_path)
            and all(map(_SPARK_FILE_PATTERN.fullmatch, existing_files))
        ):
            raise FileExistsError(
                f"refusing to replace {path}: it holds files that are not an earlier result"
            )
        touch(self.spark, marker_path)
        return path
