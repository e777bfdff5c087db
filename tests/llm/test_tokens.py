"""Tests that chunked encoding matches the reference tokenizer and token stores round-trip losslessly."""

import json
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourloom.llm import dac, queries, token_store, tokens
from hourloom.llm.tasks import RaggedArray
from hourloom.llm.token_store import TokenStore
from tests.builders import collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, generate_text

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [*" \n\t\r.,!?;:'~0aZ\x1f\x7f\x85\xa0 ᠎   　́éÀΣİ🚀"]
FRAGMENTS += ["'s", "'ll", " the", "word", "  ", "...", " ~", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=40).map(
        "".join
    ),
    max_size=12,
)


@cache
def definition_of(name):
    return Path(tokens.get_tokenizer_path(name)).read_text()


@cache
def plain(name):
    return Tokenizer.from_str(definition_of(name))


def reference_token_ids(name, text):
    return plain(name).encode(text or "", add_special_tokens=False).ids


def as_lists(ragged):
    return [
        ragged.values[start:end].tolist()
        for start, end in zip(ragged.offsets, ragged.offsets[1:])
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    encoder = tokens.encoder_of(definition_of(name))
    assert encoder.cuts_texts
    assert as_lists(encoder.encode(pa.array(["cut off", *texts])[1:])) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 2000)
    encoder = tokens.CachingEncoder(definition_of(TOKENIZER_FILES[0]))
    for seed in range(6):
        assert as_lists(encoder.encode(pa.array([generate_text(seed, 900)]))) == [
            reference_token_ids(TOKENIZER_FILES[0], generate_text(seed, 900))
        ]


def test_unknown_tokenizer_config_falls_back_to_full_text_encoding():
    config = json.loads(definition_of(TOKENIZER_FILES[0]))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = tokens.CachingEncoder(json.dumps(config))
    text = "one, two.\nthree"
    assert not encoder.cuts_texts
    assert as_lists(encoder.encode(pa.array([text]))) == [
        Tokenizer.from_str(json.dumps(config)).encode(text).ids
    ]


def shard_bytes(values, widths=dac.CHUNK_WIDTHS):
    sink = pa.BufferOutputStream()
    dac.write_shard(
        sink,
        pa.array([7]),
        RaggedArray(np.array(values, np.uint32), np.array([0, len(values)])),
        widths,
    )
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize(
    "widths", [dac.CHUNK_WIDTHS, (8, 8, 8, 8), (1, 3, 5, 7, 2, 6, 8)]
)
@pytest.mark.parametrize("size", [1, 511, 512, 513, 3000])
def test_shard_round_trips_via_random_access_and_full_decode(widths, size):
    rng = random.Random(size)
    values = [2**32 - 1] + [
        rng.getrandbits(rng.randint(0, 32)) for _ in range(size - 1)
    ]
    shard = dac.ShardReader(pa.BufferReader(shard_bytes(values, widths)))
    assert [shard.token(position) for position in range(size)] == values
    assert as_lists(shard.documents()[1]) == [values]
    with pytest.raises(IndexError):
        shard.token(size)


def test_token_lookup_reads_few_bytes_and_small_ids_are_stored_compactly():
    values = [n % 200 for n in range(100_000)] + [50_000]
    data, read_sizes = shard_bytes(values), []

    class CountingReader:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return data[offset : offset + size]

    assert dac.ShardReader(CountingReader()).token(100_000) == 50_000
    assert sum(read_sizes) < 300
    assert len(data) < 1.15 * len(values)


def test_rejects_corrupt_shards_and_insufficient_chunk_widths():
    with pytest.raises(ValueError, match="not a token shard"):
        dac.ShardReader(pa.BufferReader(bytes(100)))
    with pytest.raises(ValueError, match="cut off"):
        dac.ShardReader(pa.BufferReader(shard_bytes(range(999))[:-1])).documents()
    with pytest.raises(ValueError, match="widths"):
        dac.validate_widths((8, 8))


def test_store_round_trips_edge_case_rows_in_doc_id_order(cluster_like, tmp_path):
    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n, n)) for n in range(60)]
    store = TokenStore(cluster_like, str(tmp_path / "a store"))
    store.write(
        documents(cluster_like, rows),
        tokens.get_tokenizer_path(TOKENIZER_FILES[0]),
        end_id=70_000,
        shard_tokens=100,
    )
    # Simulate a partial shard left behind by a failed task attempt.
    (tmp_path / "a store" / "shards" / "000000-0000-lost.dac").write_bytes(
        b"half a shard"
    )

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in stored_rows] == [
        doc_id for doc_id, _ in sort_rows(rows)
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ) == sort_rows(
        (doc_id, [*reference_token_ids(TOKENIZER_FILES[0], text), 70_000])
        for doc_id, text in rows
    )
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [row.n_tokens for row in stored_rows]
    )[:-1].tolist()
    assert store.manifest().count() > 1

    token_ids = np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4").tolist()
    valid_positions = sorted(
        [
            *range(0, len(token_ids), 997),
            *[row.start for row in stored_rows],
            len(token_ids) - 1,
        ]
    )
    positions_df = cluster_like.createDataFrame(
        [(n,) for n in [*valid_positions, -1, len(token_ids), None]], "position bigint"
    )
    assert collect_sorted(store.tokens_at(positions_df)) == [
        (position, token_ids[position]) for position in valid_positions
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_args = (
        documents(spark, []),
        tokens.get_tokenizer_path(TOKENIZER_FILES[0]),
        0,
    )
    assert (
        TokenStore(spark, str(tmp_path)).write(*write_args).documents().collect() == []
    )
    with pytest.raises(FileExistsError):
        TokenStore(spark, str(tmp_path)).write(*write_args)


def test_failed_manifest_write_leaves_no_store_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    store = TokenStore(spark, str(tmp_path))
    failing_col = F.raise_error("stopped").cast("long")
    write_args = (
        documents(spark, [(1, "two words")]),
        tokens.get_tokenizer_path(TOKENIZER_FILES[0]),
        0,
    )
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(
            token_store,
            "scan",
            lambda shards_df, *_, **__: shards_df.withColumn("start", failing_col),
        )
        store.write(*write_args)
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        store.documents()
    assert collect_sorted(
        store.write(*write_args).documents(), "doc_id", "start", "n_tokens"
    ) == [(1, 0, 3)]


def test_stored_sample_corpus_matches_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array(
            [*reference_token_ids(TOKENIZER_FILES[0], row["text"]), 0], "<u4"
        )
        expected.append((row["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert collect_sorted(queries.stored_tokens(spark, sample_dir)) == expected
