"""Write a directory and a small file per high-cardinality key, on a filesystem mounted by all executors.

On such a filesystem, Spark's built-in writer forks `chmod` for every file and directory unless Hadoop's native
library is installed, and then commits the directories sequentially. Here Spark still partitions, sorts and formats
the lines, but each task writes them directly to the output files.

This module has no dependencies on the rest of the package.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame


def _group_lines_by_folder(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Group each batch's consecutive rows by `folder` and yield (folder, newline-joined lines) pairs."""
    for batch in batches:
        folder_runs = pc.run_end_encode(batch["folder"])
        grouped_lines = pa.ListArray.from_arrays(
            [0, *folder_runs.run_ends.to_pylist()], batch["line"]
        )
        chunks = pc.binary_join(grouped_lines, pa.scalar("\n", batch["line"].type))
        yield from zip(
            folder_runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks)
        )


def _write_partition(
    root: str, heading: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task_context = TaskContext.get()
    # Deterministic filenames and atomic renames make task retries idempotent.
    file_name = f"part-{task_context.partitionId():05d}.csv"
    for folder, chunks in groupby(_group_lines_by_folder(batches), itemgetter(0)):
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        temp_path = f"{root}/{folder}/.attempt-{task_context.taskAttemptId()}"
        with open(temp_path, "wb") as file:
            file.write(heading)
            for _, chunk in chunks:
                file.writelines([chunk, b"\n"])
        os.replace(temp_path, f"{root}/{folder}/{file_name}")
    return iter(())


def write_small_files(
    lines_df: DataFrame, root: str, header: str | None = None
) -> None:
    """Write each `line` to its `folder` under `root`, in one CSV file per partition with an optional `header`.

    Rows with the same `folder` must be contiguous within a partition.
    """
    header_bytes = b"" if header is None else f"{header}\n".encode()
    lines_df.mapInArrow(
        partial(_write_partition, root, header_bytes), lines_df.schema
    ).collect()


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
