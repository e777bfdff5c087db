"""Utilities for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourloom.filesystem import create_file, resolve_hadoop_path
from hourloom.scratch import new_scratch_dir

Batches = Iterator[pa.RecordBatch]

# A task's working memory is a small multiple of the batch size. A text over this limit gets its own batch.
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so it does not need to be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_dir(spark, 'library')}.zip"
    create_file(spark, path, archive.getvalue())
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, setting the session's batch size to BATCH_BYTES unless already configured."""
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length `size` that `func` returns per partition. Only the total is collected to the driver."""

    def emit_nonzero_entries(batches: Batches) -> Batches:
        vector = func(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {
                "index": indices.astype(np.int32),
                "value": vector[indices].astype(np.float64),
            }
        )

    partial_sums = map_batches(df, emit_nonzero_entries, "index int, value double")
    sums = partial_sums.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return total


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


class RaggedArray(NamedTuple):
    """Variable-length numeric lists stored contiguously: list i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Return a zero-copy view of each text's UTF-8 bytes."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def concatenate(cls, arrays: list[RaggedArray]) -> RaggedArray:
        """Concatenate ragged arrays in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        offsets = lengths_to_offsets(lengths)
        positions = np.repeat(starts - offsets[:-1], lengths)
        positions += np.arange(len(positions))
        return RaggedArray(self.values[positions], offsets)

    def sums(self) -> np.ndarray:
        """Return the sum of each list."""
        sums = np.zeros(len(self.offsets) - 1, self.values.dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(self.values, self.offsets[:-1][is_nonempty])
        return sums

    def to_binary(self) -> pa.Array:
        """Return each list's raw bytes as an Arrow binary value, without copying the data."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts on ASCII whitespace and return the vocabulary and each text's indices into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.values, "")
    dict_encoded = parts.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    return dict_encoded.dictionary, RaggedArray(
        dict_encoded.indices.to_numpy(), offsets
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the unsigned 64-bit hashes of the words in each text."""
    vocabulary, word_indices = split_words(texts)
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return RaggedArray(hashes[word_indices.values], word_indices.offsets)
