"""Token store shard format: token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

An id is split into chunks, lowest bits first. Level 0 holds every id's first chunk, level 1 the second chunks of
the ids that need one, and so on. A bitmap per level marks which ids continue, and the rank of an id's bit is its
index in the next level. With a rank directory, random access takes three small reads per level.

All numbers are little-endian:

    header      "HLDAC001", then uint64 each: documents, leading documents with a null id, levels
    levels      uint64 each, per level: chunk width in bits, number of chunks
    doc ids     int64 per document
    doc offsets int64 per document, then the total token count
    per level   the chunks, bit-packed in groups of 8; then, except for the last level,
                the bitmap, padded to blocks of 512 bits, and per block a uint32 count of the set bits before it
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hourloom.llm.tasks import RaggedArray, lengths_to_offsets
from hourloom.llm.tokens import ID_TYPE

# BPE assigns token ids roughly by frequency, so many fit in 8 or 12 bits.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_MAGIC = b"HLDAC001"
_HEADER = struct.Struct("<8sQQQ")
_LEVEL = struct.Struct("<QQ")
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


def validate_widths(widths: Sequence[int]) -> None:
    """Raise ValueError unless each chunk width is 1 to 8 bits and together they can hold any 32-bit id."""
    if sum(widths) < 32 or not all(1 <= width <= 8 for width in widths):
        raise ValueError(
            f"chunk widths must be 1 to 8 bits and add up to at least 32, not {widths}"
        )


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    if width == 8:
        return groups.tobytes()
    packed = np.zeros(len(groups), "<u8")
    for slot in range(8):
        packed |= groups[:, slot].astype(np.uint64) << (slot * width)
    return packed.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    groups = np.frombuffer(data, np.uint8).reshape(-1, width)
    if width < 8:
        packed = np.pad(groups, ((0, 0), (0, 8 - width))).view("<u8")[:, 0]
        groups = np.stack(
            [(packed >> (slot * width)).astype(np.uint8) for slot in range(8)], axis=1
        )
    return groups.ravel()[:count] & (2**width - 1)


def _build_rank_bitmap(continuation_mask: np.ndarray) -> bytes:
    bitmap = np.packbits(continuation_mask, bitorder="little")
    blocks = np.pad(bitmap, (0, -len(bitmap) % _BLOCK_BYTES)).reshape(-1, _BLOCK_BYTES)
    ranks = lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1, dtype=np.int64))[
        :-1
    ]
    return blocks.tobytes() + ranks.astype("<u4").tobytes()


def write_shard(
    sink: pa.NativeFile,
    doc_ids: pa.Array,
    ids: RaggedArray,
    widths: Sequence[int] = CHUNK_WIDTHS,
) -> None:
    """Write the documents' token `ids` as a shard. Documents with a null document id must come first."""
    levels, sections, remaining = [], [], ids.values
    for width in widths:
        levels.append(_LEVEL.pack(width, len(remaining)))
        sections.append(_pack_bits(remaining.astype(np.uint8) & (2**width - 1), width))
        continuation_mask = remaining >= 2**width
        if not continuation_mask.any():
            break
        sections.append(_build_rank_bitmap(continuation_mask))
        remaining = remaining.compress(continuation_mask) >> width
    header = _HEADER.pack(_MAGIC, len(doc_ids), doc_ids.null_count, len(levels))
    index = np.concatenate([doc_ids.fill_null(0).to_numpy(), ids.offsets]).astype("<i8")
    sink.writelines([header, *levels, index.tobytes(), *sections])


class _Level(NamedTuple):
    width: int
    size: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class ShardReader:
    """Reads a shard file. Opening it reads only the header."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        magic, self._n_docs, self._n_unnamed, n_levels = _HEADER.unpack(
            self._read(0, _HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        self._index_at = _HEADER.size + n_levels * _LEVEL.size
        self._levels: list[_Level] = []
        offset = self._index_at + 8 * (2 * self._n_docs + 1)
        for width, size in _LEVEL.iter_unpack(
            self._read(_HEADER.size, n_levels * _LEVEL.size)
        ):
            bitmap_offset = offset + (size + 7) // 8 * width
            n_blocks = (size + _BLOCK_BITS - 1) // _BLOCK_BITS
            self._levels.append(
                _Level(
                    width,
                    size,
                    offset,
                    bitmap_offset,
                    bitmap_offset + n_blocks * _BLOCK_BYTES,
                )
            )
            offset = self._levels[-1].ranks_at + 4 * n_blocks

    def token(self, position: int) -> int:
        """Return the token id at `position` without decoding any others."""
        if not 0 <= position < self._levels[0].size:
            raise IndexError(position)
        value = shift = 0
        for level in self._levels:
            group, slot = divmod(position, 8)
            chunks = self._number(level.chunks_at + group * level.width, level.width)
            value |= ((chunks >> (slot * level.width)) % 2**level.width) << shift
            shift += level.width
            block, bit = divmod(position, _BLOCK_BITS)
            is_last = level is self._levels[-1]
            bits = (
                0
                if is_last
                else self._number(level.bitmap_at + block * _BLOCK_BYTES, _BLOCK_BYTES)
            )
            if not (bits >> bit) & 1:
                break
            position = (
                self._number(level.ranks_at + 4 * block, 4)
                + (bits % 2**bit).bit_count()
            )
        return value

    def documents(self) -> tuple[pa.Array, RaggedArray]:
        """Decode the whole shard and return the document ids and their token ids."""
        values = None
        for level in reversed(self._levels):
            packed = self._read(level.chunks_at, level.bitmap_at - level.chunks_at)
            chunks = _unpack_bits(packed, level.width, level.size).astype(ID_TYPE)
            if values is not None:
                bitmap = np.frombuffer(
                    self._read(level.bitmap_at, level.ranks_at - level.bitmap_at),
                    np.uint8,
                )
                continuation_indices = np.flatnonzero(
                    np.unpackbits(bitmap, bitorder="little").view(bool)
                )
                chunks[continuation_indices] |= values << level.width
            values = chunks
        index = np.frombuffer(
            self._read(self._index_at, 8 * (2 * self._n_docs + 1)), "<i8"
        )
        doc_ids = pa.array(
            index[: self._n_docs], mask=np.arange(self._n_docs) < self._n_unnamed
        )
        return doc_ids, RaggedArray(values, index[self._n_docs :])

    def _read(self, offset: int, size: int) -> bytes:
        data = self._source.read_at(size, offset)
        if len(data) < size:
            raise ValueError("the token shard is cut off")
        return data

    def _number(self, offset: int, size: int) -> int:
        return int.from_bytes(self._read(offset, size), "little")
