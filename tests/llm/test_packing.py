"""Tests for sequence packing: sum-of-squares placement, token preservation and padding overhead."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hourloom.llm import queries
from hourloom.llm.packing import (
    OpenWindowPool,
    Piece,
    pack_documents,
    pack_stream,
    explode_pieces,
)
from hourloom.llm.tokens import get_tokenizer_path
from tests.builders import collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def whole(doc_id, length):
    return Piece(doc_id, length, 0, np.arange(length))


def test_each_placement_minimises_sum_of_squares():
    rng, pool = random.Random(0), OpenWindowPool(20)

    def compute_placement_cost(level, length):
        counts = Counter(
            {
                fill_level: len(windows)
                for fill_level, windows in enumerate(pool.windows)
            }
        )
        counts.update({level: -1, level + length: 1})
        return sum(
            count**2 for fill_level, count in counts.items() if 0 < fill_level < 20
        )

    for doc_id in range(2000):
        length = rng.choice([1, 3, 7, 8, 11, 12, 13, 20])
        candidate_levels = [
            level for level in range(21 - length) if level == 0 or pool.windows[level]
        ]
        assert pool.best_level(length) == min(
            candidate_levels,
            key=lambda level: (compute_placement_cost(level, length), -level),
        )
        pool.place(whole(doc_id, length))


def test_rarely_splits_documents_that_can_fill_windows_exactly():
    rng = random.Random(1)
    windows = list(
        pack_stream(
            [whole(doc_id, rng.choice([2, 3])) for doc_id in range(3000)],
            9,
            max_open=100,
        )
    )
    assert sum(map(len, windows)) < 3010


@pytest.mark.parametrize("max_open", [1, 5, 1000])
def test_fills_all_but_last_window_and_packs_each_token_once(max_open):
    rng = random.Random(2)
    lengths = [
        rng.choice([1, 63, 64, 65, 128, rng.randint(1, 200)]) for _ in range(500)
    ]
    windows = list(
        pack_stream([whole(*doc) for doc in enumerate(lengths)], 64, max_open)
    )
    assert {sum(len(piece.ids) for piece in window) for window in windows[:-1]} == {64}
    pieces = [piece for window in windows for piece in window]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed = sorted(
        (piece.doc_id, token_id) for piece in pieces for token_id in piece.ids
    )
    assert packed == [
        (doc_id, token_id)
        for doc_id, length in enumerate(lengths)
        for token_id in range(length)
    ]


def test_packs_edge_case_rows_without_token_loss(spark, path, ids_of):
    pieces = explode_pieces(
        pack_documents(documents(spark, EDGE_CASE_ROWS), path, end_id=2, capacity=100)
    ).collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


@pytest.mark.parametrize(
    ("n_docs", "sequences"), [(0, []), (4, [[2] * 4]), (5, [[2] * 5 + [9] * 11])]
)
def test_pads_sequence_unless_length_is_power_of_two(spark, path, n_docs, sequences):
    docs = documents(spark, [(doc_id, "") for doc_id in range(n_docs)], partitions=1)
    packed = pack_documents(docs, path, end_id=2, capacity=16, pad_id=9).collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in packed] == sequences


def test_packs_sample_corpus_losslessly_with_low_padding(spark, sample_dir, ids_of):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    positions_by_sequence = defaultdict(list)
    pieces = collect_sorted(queries.packed_pieces(spark, sample_dir))
    for doc_id, start, length, crc, doc_tokens, sequence_id, offset in pieces:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert crc == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
        positions_by_sequence[sequence_id] += range(offset, offset + length)
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert all(
        sorted(positions) == list(range(min(len(positions), 4096)))
        for positions in positions_by_sequence.values()
    )
    assert sum(packed_counts.values()) > 0.99 * 4096 * len(positions_by_sequence)
