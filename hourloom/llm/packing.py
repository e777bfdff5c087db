"""Pack documents into training sequences with sum-of-squares online bin packing (Csirik et al., 2006).

Each partition is tokenised and packed as a single stream in id order. There is no shuffle, so no source or group
of duplicates can become a hot key, and a retried task produces the same sequences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.corpus import select_texts
from hourloom.llm.tasks import (
    BATCH_BYTES,
    Batches,
    RaggedArray,
    map_batches,
    lengths_to_offsets,
)
from hourloom.llm.tokens import ID_TYPE, encode_texts, broadcast_tokenizer

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_SEQUENCE_SCHEMA = f"n_tokens bigint, ids binary, pieces array<struct<{','.join(f'{n}:bigint' for n in _PIECE_FIELDS)}>>"
_INFEASIBLE_COST = 2**30


class Piece(NamedTuple):
    """A contiguous slice of token `ids`, beginning at index `start` of a document with `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first `length` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


def _count_tokens(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


class OpenWindowPool:
    """Partially filled windows, indexed by fill level.

    Each piece is placed to minimise the sum, over all levels, of the squared window count. This keeps gaps of many
    sizes available, so later pieces tend to fill one exactly.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.n_open = 0
        self.windows: list[list[Window]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a window leaves or reaches a level. Empty and full windows are excluded.
        self._leaving = np.array([0] + [_INFEASIBLE_COST] * capacity, np.int32)
        self._reaching = np.array([1] * capacity + [0], np.int32)

    def best_level(self, length: int) -> int:
        """Return the best fill level to add `length` tokens to, or 0 for a new window. Ties favour the fullest."""
        max_level = self.capacity - length
        return max_level - int(
            (self._leaving[: max_level + 1] + self._reaching[length:])[::-1].argmin()
        )

    def place(self, piece: Piece) -> Window | None:
        """Add a piece, and return its window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = [piece]
        if level:
            window = self.windows[level].pop()
            window.append(piece)
            self._recount(level, -1)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self.windows[level].append(window)
        self._recount(level, 1)
        return None

    def _recount(self, level: int, delta: int) -> None:
        count = len(self.windows[level])
        self._leaving[level] = 1 - 2 * count if count else _INFEASIBLE_COST
        self._reaching[level] = 1 + 2 * count
        self.n_open += delta


def _flush_windows(pool: OpenWindowPool) -> Iterator[Window]:
    """Flush all open windows, filling the fullest with pieces from the emptiest and splitting pieces to fit."""
    windows = deque(window for level in pool.windows for window in level)
    while windows:
        window = windows.pop()
        gap = pool.capacity - _count_tokens(window)
        while gap and windows:
            head, rest = windows[0].pop().split(gap)
            window.append(head)
            gap -= len(head.ids)
            if len(rest.ids):
                windows[0].append(rest)
            elif not windows[0]:
                windows.popleft()
        yield window


def pack_stream(
    documents: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[Window]:
    """Pack documents in input order. Only the last window can be partially filled."""
    pool = OpenWindowPool(capacity)
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.split(capacity)
            yield [head]
        # Copy the ids so that a buffered piece does not keep its whole batch in memory.
        if window := pool.place(piece._replace(ids=piece.ids.copy())):
            yield window
        if pool.n_open > max_open:
            *full_windows, last_window = _flush_windows(pool)
            pool = OpenWindowPool(capacity)
            yield from full_windows
            yield from filter(None, map(pool.place, last_window))
    yield from _flush_windows(pool)


def _build_sequence_batch(
    windows: list[Window], capacity: int, pad_id: int
) -> pa.RecordBatch:
    token_counts = np.array([_count_tokens(window) for window in windows])
    offsets = lengths_to_offsets(
        np.where(np.bitwise_count(token_counts) == 1, token_counts, capacity)
    )
    ids = np.full(offsets[-1], pad_id, ID_TYPE)
    piece_metadata = []
    for window, window_start in zip(windows, offsets.tolist()):
        window_metadata, offset = [], 0
        for piece in window:
            ids[window_start + offset : window_start + offset + len(piece.ids)] = (
                piece.ids
            )
            window_metadata.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        piece_metadata.append(window_metadata)
    pieces = pa.array(piece_metadata, _PIECES_TYPE)
    return pa.record_batch(
        {
            "n_tokens": token_counts,
            "ids": RaggedArray(ids, offsets).to_binary(),
            "pieces": pieces,
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    pad_id: int = 0,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and pack the tokens into sequences so that each appears exactly once.

    Each row has a `sequence_id` (unique, not consecutive), `n_tokens`, the token `ids` as little-endian uint32,
    and its `pieces`. A piece describes `length` tokens at `offset` in the sequence, taken from index `start` of
    document `doc_id`, which has `doc_tokens` tokens in total. The ids are padded to `capacity` unless their count
    is a power of two.

    A document longer than `capacity` is split into full sequences and a remainder. Other documents are split only
    when open windows are flushed, at the end of a partition or when there are more than `max_open`, so each
    partition pads at most one sequence. A null or empty text produces only `end_id`. Duplicate rows and rows with
    a null id are packed like any other. Empty input returns no sequences.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Batches) -> Iterator[Piece]:
        for batch in batches:
            ids, offsets = encode_texts(batch["text"], tokenizer, end_id)
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                yield Piece(doc_id, end - start, 0, ids[start:end])

    def pack_partition(batches: Batches) -> Batches:
        windows = pack_stream(encode_batches(batches), capacity, max_open)
        while chunk := list(
            islice(windows, 1 + BATCH_BYTES // (capacity * ID_TYPE.itemsize))
        ):
            yield _build_sequence_batch(chunk, capacity, pad_id)

    sequences = map_batches(
        select_texts(docs).sortWithinPartitions("doc_id", "text"),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its `sequence_id` and its slice of `ids`."""
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids")
    id_bytes = ID_TYPE.itemsize
    return pieces.withColumn(
        "ids",
        F.substring("ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes),
    )
