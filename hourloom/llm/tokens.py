"""Batch tokenization of full texts using a `tokenizers` file.

Most words in a text have been seen before. If a tokenizer is known never to merge across word boundaries, texts are
split into chunks at those boundaries, and each worker caches the encoding of each distinct chunk. The token ids are
identical to those from encoding the full text, which is the fallback for all other tokenizers.
"""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hourloom.llm.tasks import RaggedArray, lengths_to_offsets

# Output dtype for token ids: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MEMO_BYTES = 24 * 2**20
_CHUNKS_PER_TEXT = 256
_TEXTS_PER_CALL = 128
_CHUNK_SEPARATOR = " ~"
_BOUNDARY_PUNCTUATION = ".,;:!?"

# Tokenizer pipeline steps that never depend on text across a chunk boundary.
_CHUNK_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_CHUNK_SAFE_PRETOKENIZERS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": _WORD_PATTERN,
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
]


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_CHUNK_START = _byte_lookup_table(f" \n{_BOUNDARY_PUNCTUATION}".encode())
_IS_SPACE_OR_NEWLINE = _byte_lookup_table(b" \n")
_IS_ALPHANUMERIC = _byte_lookup_table((string.ascii_letters + string.digits).encode())
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_UNICODE_SPACE = _byte_lookup_table(b"\x80\x81\x9a\xa0\xc2")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file to the executors. Its size depends on the vocabulary, not the corpus."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(
    texts: pa.Array, tokenizer: Broadcast[str], end_id: int
) -> RaggedArray:
    """Encode each text as token ids without adding special tokens, then append `end_id`."""
    ids = encoder_of(tokenizer.value).encode(texts)
    pa.default_memory_pool().release_unused()
    terminated_ids = np.insert(ids.values.astype(ID_TYPE), ids.offsets[1:], end_id)
    return RaggedArray(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> CachingEncoder:
    """Return the worker's encoder for a tokenizer JSON definition. The encoder and its cache persist across tasks."""
    return CachingEncoder(definition)


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _is_chunk_safe(definition: dict) -> bool:
    def is_safe_token(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (
            depends_on_context
            or re.search(rf"[\s{_BOUNDARY_PUNCTUATION}]", token["content"])
        )

    return (
        all(
            step in _CHUNK_SAFE_NORMALIZERS
            for step in _get_component_steps(definition["normalizer"], "normalizers")
        )
        and _get_component_steps(definition["pre_tokenizer"], "pretokenizers")
        in _CHUNK_SAFE_PRETOKENIZERS
        and all(map(is_safe_token, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace."""
    last_byte = data.take(positions - 1, mode="clip")
    second_last_byte = data.take(positions - 2, mode="clip")
    return (last_byte > 0x20) & (
        (last_byte < 0x80) | ~_MAY_BE_UNICODE_SPACE[second_last_byte]
    )


def _split_into_chunks(texts: RaggedArray) -> RaggedArray:
    """Split between texts, between a word and a space or newline, and between an alphanumeric and any of `.,;:!?`."""
    data = texts.values
    candidates = np.flatnonzero(data <= max(_BOUNDARY_PUNCTUATION.encode()))
    candidates = candidates[_IS_CHUNK_START[data[candidates]]]
    is_safe = np.where(
        _IS_SPACE_OR_NEWLINE[data[candidates]],
        _follows_non_whitespace(data, candidates),
        _IS_ALPHANUMERIC[data[candidates - 1]],
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[is_safe]] = is_boundary[texts.offsets] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))


class CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded chunks."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._divider = self._encode_each([_CHUNK_SEPARATOR]).values
        self.cuts_texts = (
            _is_chunk_safe(json.loads(definition)) and len(self._divider) == 1
        )
        self._chunks, self._ids = pa.array([], pa.string()), self._encode_each([])

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if not self.cuts_texts:
            return self._encode_each(texts.to_pylist())
        text_bytes = RaggedArray.of_bytes(texts)
        chunks = _split_into_chunks(text_bytes)
        dict_encoded = chunks.to_binary().view(pa.string()).dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(chunks.offsets, text_bytes.offsets)]
        )

    def _recall(self, chunks: pa.Array) -> RaggedArray:
        """Look up the token ids of distinct chunks, encoding and caching any misses.

        A full cache evicts its newer half, since the older half holds the frequent chunks.
        """
        while (
            self._chunks.nbytes + self._ids.values.nbytes + self._ids.offsets[1:].nbytes
            > _MEMO_BYTES
        ):
            retained_indices = np.arange(len(self._chunks) // 2)
            self._chunks, self._ids = self._chunks.take(
                retained_indices
            ), self._ids.take(retained_indices)
        # Build the hash table on the batch and probe it with the cache, since the smaller side is cheaper to hash.
        batch_indices = pc.index_in(self._chunks, value_set=chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._chunks) + np.arange(
                len(cache_misses)
            )
            new_chunks = chunks.take(cache_misses)
            self._ids = RaggedArray.concatenate(
                [self._ids, self._encode_chunks(new_chunks)]
            )
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        return self._ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        data, offsets = RaggedArray.of_bytes(chunks)
        has_separator = pc.match_substring(chunks, _CHUNK_SEPARATOR.strip()).to_numpy(
            zero_copy_only=False
        )
        can_join = (
            _IS_SPACE_OR_NEWLINE[data[offsets[:-1]]]
            & _follows_non_whitespace(data, offsets[1:])
            & ~has_separator
        )
        texts = chunks.to_numpy(zero_copy_only=False)
        parts = [
            self._encode_each(texts[~can_join].tolist()),
            self._encode_joined(texts[can_join].tolist()),
        ]
        return RaggedArray.concatenate(parts).take(
            np.argsort(np.argsort(can_join, kind="stable"))
        )

    def _encode_joined(self, chunks: list[str]) -> RaggedArray:
        """Encode groups of chunks as single texts, with a separator after each chunk, to reduce per-text overhead."""
        starts = range(0, len(chunks), _CHUNKS_PER_TEXT)
        ids, _ = self._encode_each(
            [
                _CHUNK_SEPARATOR.join([*chunks[start : start + _CHUNKS_PER_TEXT], ""])
                for start in starts
            ]
        )
        is_separator = ids == self._divider[0]
        return RaggedArray(
            ids[~is_separator],
            lengths_to_offsets(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1),
        )

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        parts = [RaggedArray(np.zeros(0, self._id_type), np.zeros(1, np.int64))]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            lengths = np.array([len(token_ids) for token_ids in ids])
            parts.append(
                RaggedArray(
                    np.fromiter(chain.from_iterable(ids), self._id_type),
                    lengths_to_offsets(lengths),
                )
            )
        return RaggedArray.concatenate(parts)
