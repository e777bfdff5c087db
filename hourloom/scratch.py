"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from hourloom.filesystem import NO_CHECKSUM_CONF, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Without the setting, the context's checkpoint folder serves. Only a local session may have neither.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return f"{checkpoint_dir.rstrip('/')}/hourloom-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourloom-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `rows` to Parquet in the shared directory and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer an actual size instead of an
    estimate that compounds with every join in a loop. Pass `spark` to read the result in a different session.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_dir(spark, "stage")
    rows.write.options(**NO_CHECKSUM_CONF).parquet(path)
    if (scratch_dirs := _scoped_scratch_dirs.get()) is not None:
        scratch_dirs.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `materialize` created within this context."""
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scratch_dirs:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of `build_fn`, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_fn(*args))
