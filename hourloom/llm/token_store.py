"""Sharded storage for a corpus as one stream of token ids, with random access that decodes only the requested token.

A store is a directory containing `shards/*.dac` (see `dac`) and `manifest`, a Parquet table listing each `file` with
its `start` offset in the stream and its `n_tokens`. Each task attempt writes to unique file names, and only files
from successful attempts are added to the manifest, so a lost executor leaves at most orphaned files. The manifest is
committed atomically, so an interrupted write leaves no store and can be retried.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.filesystem import exists, resolve_hadoop_path, rename
from hourloom.llm.corpus import select_texts
from hourloom.llm.dac import CHUNK_WIDTHS, ShardReader, validate_widths, write_shard
from hourloom.llm.tasks import Batches, RaggedArray, map_batches
from hourloom.llm.tokens import encode_texts, broadcast_tokenizer
from hourloom.operators.joins import skew_join
from hourloom.operators.ordered import scan, running_sum_before
from hourloom.scratch import materialize
from hourloom.session import get_shuffle_partitions

_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint"
_POSITIONS_PER_BIN = 2**22
_DOCUMENTS_PER_BATCH = 1024


@dataclass(frozen=True)
class _ShardWriter:
    uri: str
    tokenizer: Broadcast[str]
    end_id: int
    shard_tokens: int
    widths: Sequence[int]

    def write(self, batches: Batches) -> Batches:
        file_system, shard_dir = FileSystem.from_uri(self.uri)
        file_system.create_dir(shard_dir)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for shard_index, parts in enumerate(self._fill_shards(batches)):
            doc_ids = pa.concat_arrays([doc_ids for doc_ids, _ in parts])
            ids = RaggedArray.concatenate([ids for _, ids in parts])
            file_name = f"{partition_id:06d}-{shard_index:04d}-{attempt_id}.dac"
            with file_system.open_output_stream(f"{shard_dir}/{file_name}") as sink:
                write_shard(sink, doc_ids, ids, self.widths)
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "number": [shard_index],
                    "file": [file_name],
                    "n_tokens": [len(ids.values)],
                }
            )

    def _fill_shards(
        self, batches: Batches
    ) -> Iterator[list[tuple[pa.Array, RaggedArray]]]:
        parts, n_tokens = [], 0
        for batch in batches:
            ids = encode_texts(batch["text"], self.tokenizer, self.end_id)
            parts.append((batch["doc_id"], ids))
            n_tokens += len(ids.values)
            if n_tokens >= self.shard_tokens:
                yield parts
                parts, n_tokens = [], 0
        if parts:
            yield parts


def _read_documents(uri: str, batches: Batches) -> Batches:
    file_system, shard_dir = FileSystem.from_uri(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{shard_dir}/{entry['file']}") as source:
            doc_ids, ids = ShardReader(source).documents()
        starts = entry["start"] + ids.offsets[:-1]
        table = pa.table(
            {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }
        )
        yield from table.to_batches(_DOCUMENTS_PER_BATCH)


def _read_tokens(uri: str, batches: Batches) -> Batches:
    file_system, shard_dir = FileSystem.from_uri(uri)
    for batch in batches:
        token_ids = []
        for file_name, requests in groupby(
            batch.to_pylist(), lambda request: request["file"]
        ):
            with file_system.open_input_file(f"{shard_dir}/{file_name}") as source:
                shard = ShardReader(source)
                token_ids += [
                    shard.token(request["position"] - request["start"])
                    for request in requests
                ]
        yield pa.record_batch(
            {"position": batch["position"], "token_id": pa.array(token_ids, pa.int64())}
        )


@dataclass(frozen=True)
class TokenStore:
    """A token store at `path`, which must be accessible to all executors via PyArrow (shared mount, HDFS, S3, GCS)."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 2**23,
        widths: Sequence[int] = CHUNK_WIDTHS,
    ) -> TokenStore:
        """Tokenize each text, append `end_id` and write in ascending `doc_id` order. Fail if the store exists.

        A null or empty text is stored as just `end_id`. All rows are stored, including duplicates: null ids sort
        first, and rows with the same id are ordered by text hash. A shard is closed once it reaches `shard_tokens`,
        and documents are never split across shards. Empty input produces an empty store.
        """
        validate_widths(widths)
        if exists(self.spark, f"{self.path}/manifest"):
            raise FileExistsError(f"there is a token store at {self.path} already")
        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_docs = (
            select_texts(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        tokenizer = broadcast_tokenizer(self.spark, tokenizer_path)
        writer = _ShardWriter(
            self._shards_uri(), tokenizer, end_id, shard_tokens, widths
        )
        shard_metadata = map_batches(
            sorted_docs,
            writer.write,
            "task bigint, number bigint, file string, n_tokens bigint",
        )
        shards = materialize(shard_metadata).withColumn("store", F.lit(0))
        shards_with_offsets = scan(
            shards, ["store"], ["task", "number"], start=running_sum_before("n_tokens")
        )
        staging_path = f"{self.path}/manifest-{uuid.uuid4().hex}"
        shards_with_offsets.select("file", "start", "n_tokens").write.parquet(
            staging_path
        )
        rename(self.spark, staging_path, f"{self.path}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids` (little-endian uint32)."""
        shards = self.manifest().repartition(get_shuffle_partitions(self.spark))
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(shards, partial(_read_documents, self._shards_uri()), schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each `position` in the stream. Null and out-of-range positions are dropped."""
        last_position = F.col("start") + F.col("n_tokens") - 1
        bins = F.sequence(
            F.floor(F.col("start") / _POSITIONS_PER_BIN),
            F.floor(last_position / _POSITIONS_PER_BIN),
        )
        position = F.col("position").cast("long")
        requests = positions.select(
            position, F.floor(position / _POSITIONS_PER_BIN).alias("bin")
        )
        shards = self.manifest().withColumn("bin", F.explode(bins))
        shard_requests = skew_join(
            requests,
            shards,
            ["bin"],
            "inner",
            position.between(F.col("start"), last_position),
        )
        reader = partial(_read_tokens, self._shards_uri())
        return map_batches(
            shard_requests.sortWithinPartitions("position"),
            reader,
            "position bigint, token_id bigint",
        )

    def _shards_uri(self) -> str:
        file_system, shard_dir = resolve_hadoop_path(self.spark, f"{self.path}/shards")
        scheme, rest = (
            file_system.makeQualified(shard_dir).toUri().toASCIIString().split(":", 1)
        )
        return f"{'s3' if scheme == 's3a' else scheme}:{rest}"
