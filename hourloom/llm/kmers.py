"""Find repeated edges in a corpus's De Bruijn graph, where each edge is a k-mer of k consecutive words.

Nearly every word starts an edge and few edges repeat, so edges are not shuffled as rows. Each task hash-partitions
them into compressed blocks, at about ten bytes per edge, and one task per bucket finds the repeated ones. Each
batch, and each intermediate task that forwards blocks, emits an edge only once. Its other occurrences are
pre-aggregated alongside it, and their coordinates are spread evenly over all buckets, so a very common passage
does not cause skew.

A document is a walk through the graph. The colour of a node, relative to an edge, is the sum of the hashed
coordinates (doc, position) at which that edge's walks visit the node. The `head` colour of one edge therefore
equals the `tail` colour of the next if and only if the same walks traverse both, i.e. the path does not branch.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.tasks import Batches, map_batches, word_hashes
from hourloom.scratch import materialize

# Bytes of text per bucket. Bounds the memory of the task that sorts the bucket.
BUCKET_BYTES = 8 * 2**20
# Maximum number of blocks a task writes at a time, which keeps blocks large. More buckets need more shuffle passes.
FAN_OUT = 2048

_BLOCK_SCHEMA = "bucket int, firsts binary, colours binary, repeats binary"
_OCCURRENCE_SCHEMA = (
    "edge bigint, doc bigint, position bigint, tail bigint, head bigint"
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class _EdgeTables(NamedTuple):
    """Edge occurrences stored as three tables, each a uint64 array of shape (3, n)."""

    firsts: (
        np.ndarray
    )  # edge, doc, position: each edge's first occurrence within one upstream batch or task
    colours: (
        np.ndarray
    )  # edge, tail, head: summed over its remaining occurrences in that batch or task
    repeats: np.ndarray  # edge, doc, position: those remaining occurrences


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def _compute_colours(occurrences: np.ndarray) -> np.ndarray:
    edges, docs, positions = occurrences
    tails = _mix_hash(docs + _GOLDEN) + positions * _GOLDEN
    return np.stack([edges, _mix_hash(tails), _mix_hash(tails + _GOLDEN)])


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def _sum_per_edge(colours: np.ndarray) -> np.ndarray:
    colours = colours.take(np.argsort(colours[0], kind="stable"), axis=1)
    starts = np.flatnonzero(_run_start_mask(colours[0]))
    return np.vstack([colours[0, starts], np.add.reduceat(colours[1:], starts, axis=1)])


def _sort_by_position(occurrences: np.ndarray) -> np.ndarray:
    return occurrences.take(np.lexsort(occurrences[[2, 1]]), axis=1)


def _split_first_and_repeats(occurrences: np.ndarray) -> _EdgeTables:
    """Split occurrences into each edge's first occurrence and its repeats. Input must be sorted by (doc, position)."""
    order = np.argsort(occurrences[0])
    is_first = np.zeros(len(order), bool)
    is_first[
        np.minimum.reduceat(
            order, np.flatnonzero(_run_start_mask(occurrences[0][order]))
        )
    ] = True
    repeats = occurrences.compress(~is_first, axis=1)
    return _EdgeTables(
        occurrences.compress(is_first, axis=1),
        _sum_per_edge(_compute_colours(repeats)),
        repeats,
    )


def _compress(table: np.ndarray) -> bytes:
    """Delta-encode the last two rows of a table, then byte-shuffle it and compress it with zstd.

    Grouping bytes by plane makes the edges' shared high bits and the coordinate deltas compress well.
    """
    deltas = table.copy()
    deltas[1:, 1:] -= table[1:, :-1]
    return zstandard.compress(
        deltas.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1).tobytes(), 1
    )


def _decompress(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(3, 8, -1)
    table = np.stack([planes[:, plane] for plane in range(8)], axis=2).view(np.uint64)[
        :, :, 0
    ]
    np.cumsum(table[1:], axis=1, out=table[1:])
    return table


def _extract_edges(
    batch: pa.RecordBatch, k: int, share: int, n_shares: int
) -> _EdgeTables:
    docs = batch["doc"].to_numpy().view(np.uint64)
    doc_order = np.argsort(docs)
    words = word_hashes(batch["text"].take(doc_order))
    edges = np.zeros(max(0, len(words.values) - k + 1), np.uint64)
    for offset in range(k):
        edges *= _GOLDEN
        edges += words.values[offset : offset + len(edges)]
    doc_idx = words.owners()
    starts = np.flatnonzero(
        (doc_idx[: len(edges)] == doc_idx[k - 1 :])
        & (edges.astype(np.uint16) % n_shares == share)
    )
    doc_idx = doc_idx[starts]
    positions = (starts - words.offsets[doc_idx]).view(np.uint64)
    return _split_first_and_repeats(
        np.stack([edges[starts], docs[doc_order][doc_idx], positions])
    )


def _serialize_blocks(edges: _EdgeTables, n_buckets: int, reach: int) -> Batches:
    """Yield one block per non-empty range of `reach` buckets, assigned to an arbitrary bucket in that range."""

    def group_by_range(table: np.ndarray) -> dict[int, np.ndarray]:
        range_ids = (((table[0] >> 32) * n_buckets >> 32) // reach).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(range_ids, kind="stable")
        starts = np.flatnonzero(_run_start_mask(range_ids[order]))
        return dict(zip(range_ids[order[starts]].tolist(), np.split(order, starts[1:])))

    firsts = group_by_range(edges.firsts)
    colours = group_by_range(edges.colours)
    for (range_id, indices), repeats in zip(
        firsts.items(), np.array_split(edges.repeats, len(firsts) or 1, axis=1)
    ):
        block = _EdgeTables(
            edges.firsts.take(indices, axis=1),
            edges.colours[:, colours.get(range_id, [])],
            repeats,
        )
        first_bucket = range_id * reach
        bucket = first_bucket + int(block.firsts.sum()) % min(
            reach, n_buckets - first_bucket
        )
        tables = {name: [_compress(table)] for name, table in block._asdict().items()}
        yield pa.record_batch({"bucket": pa.array([bucket], pa.int32()), **tables})


def _deserialize_blocks(batches: Batches) -> _EdgeTables:
    parts = {name: [np.zeros((3, 0), np.uint64)] for name in _EdgeTables._fields}
    for batch in batches:
        for name, tables in parts.items():
            tables += map(_decompress, batch[name].to_pylist())
    return _EdgeTables(*[np.hstack(tables) for tables in parts.values()])


def _send(
    k: int, share: int, n_shares: int, n_buckets: int, reach: int, batches: Batches
) -> Batches:
    for batch in batches:
        yield from _serialize_blocks(
            _extract_edges(batch, k, share, n_shares), n_buckets, reach
        )


def _split_blocks(n_buckets: int, reach: int, batches: Batches) -> Batches:
    received = _deserialize_blocks(batches)
    firsts, colours, repeats = _split_first_and_repeats(
        _sort_by_position(received.firsts)
    )
    colours = _sum_per_edge(np.hstack([colours, received.colours]))
    repeats = _sort_by_position(np.hstack([repeats, received.repeats]))
    return _serialize_blocks(_EdgeTables(firsts, colours, repeats), n_buckets, reach)


def _filter_repeated(batches: Batches) -> Batches:
    firsts, colours, repeats = _deserialize_blocks(batches)
    edge_hashes = np.concatenate([firsts[0], colours[0]])
    order = np.argsort(edge_hashes)
    is_run_start = _run_start_mask(edge_hashes[order])
    repeated_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
    firsts = firsts.take(np.sort(repeated_idx[repeated_idx < firsts.shape[1]]), axis=1)
    firsts = firsts.take(np.lexsort(firsts[::-1]), axis=1)
    is_source = _run_start_mask(firsts[0])
    colour_sums = _sum_per_edge(np.hstack([_compute_colours(firsts), colours]))

    sources = np.vstack([firsts.compress(is_source, axis=1), colour_sums[1:]])
    duplicates = np.hstack([firsts.compress(~is_source, axis=1), repeats])
    column_names = ["edge", "doc", "position", "tail", "head"]
    yield pa.record_batch(list(sources.view(np.int64)), column_names)
    yield pa.record_batch(
        [*duplicates.view(np.int64), *[pa.nulls(duplicates.shape[1], pa.int64())] * 2],
        column_names,
    )


def _shuffle_to_buckets(
    blocks: DataFrame, n_buckets: int, reach: int, fan_out: int
) -> DataFrame:
    """Shuffle and split blocks until each covers a single bucket, then find the repeated edges in each bucket."""
    shuffled = blocks.repartitionById(n_buckets, "bucket")
    if reach == 1:
        return map_batches(shuffled, _filter_repeated, _OCCURRENCE_SCHEMA)
    reach = math.ceil(reach / fan_out)
    return _shuffle_to_buckets(
        map_batches(shuffled, partial(_split_blocks, n_buckets, reach), _BLOCK_SCHEMA),
        n_buckets,
        reach,
        fan_out,
    )


def find_repeated_edges(
    walks: DataFrame, k: int, bucket_bytes: int = BUCKET_BYTES, fan_out: int = FAN_OUT
) -> DataFrame:
    """Materialize all occurrences (`edge` hash, `doc`, `position`) of `k`-word sequences that occur more than once.

    `walks` has a numeric `doc` id and the `text` of each distinct document. An edge's source is its occurrence
    with the lowest (`doc`, `position`); only that row has non-null `tail` and `head` colours.

    When blocks need several shuffle passes, the edges are split into as many shards and processed sequentially, so
    the shuffle files on disk at any one time still hold each edge about once.
    """
    total_bytes = walks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shares = math.ceil(math.log(max(total_bytes / bucket_bytes, fan_out), fan_out))
    n_buckets = max(
        math.ceil(total_bytes / bucket_bytes / n_shares),
        walks.sparkSession.sparkContext.defaultParallelism,
    )
    reach = math.ceil(n_buckets / fan_out)
    # Blocks depend on input order, so sort to ensure that a retried task produces the same blocks.
    sorted_walks = walks.select("doc", "text").sortWithinPartitions("doc")
    results = []
    for share in range(n_shares):
        blocks = map_batches(
            sorted_walks,
            partial(_send, k, share, n_shares, n_buckets, reach),
            _BLOCK_SCHEMA,
        )
        results.append(
            materialize(_shuffle_to_buckets(blocks, n_buckets, reach, fan_out))
        )
    return reduce(DataFrame.union, results)
