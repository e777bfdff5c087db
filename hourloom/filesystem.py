"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# On local disk, Hadoop writes a checksum file next to each file, which doubles the cost of small files and makes
# edited files unreadable. Other file systems ignore these writer options.
NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on the local file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, target) or not fs.rename(
        hadoop_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise FileExistsError(f"cannot move {path} to {target}")


def change_suffix(
    spark: SparkSession, path: str, depth: int, old_suffix: str, new_suffix: str
) -> None:
    """Replace the suffix of the Spark part files that are `depth` partition directories below a path."""
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    fs, pattern = resolve_hadoop_path(
        spark, f"{escaped_path}{'/*' * depth}/part-*{old_suffix}"
    )
    make_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for status in fs.globStatus(pattern):
        part_file = status.getPath()
        if not fs.rename(
            part_file,
            make_path(part_file.toString().removesuffix(old_suffix) + new_suffix),
        ):
            raise OSError(f"cannot rename {part_file}")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small new file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)
    rename(spark, temp_path, path)
