"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import random
from itertools import combinations

import pytest
import xxhash

from hourloom.llm import corpus, queries
from hourloom.llm.exact_dedup import drop_exact_copies, exact_copies
from hourloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_copies,
    near_copies,
)
from tests.builders import collect_sorted
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    split_words,
)

SHARED_PREFIX = generate_text(9, 60)
EXACT_DUPLICATE_ROWS = [
    *EDGE_CASE_ROWS,
    (20, LONG_TEXT.upper()),
    (21, LONG_TEXT[:-1] + "#"),
    (22, f"{SHARED_PREFIX} one"),
    (23, f"{SHARED_PREFIX} two"),
    (24, "École"),
    (25, "école"),
    (26, "ÉCOLE"),
    (27, "tie"),
    (27, "TIE"),
]


def group_by_key(rows, key):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(key(text), []).append(doc_id)
    return groups


def select_doc_id(agg_func, doc_ids):
    return agg_func([doc_id for doc_id in doc_ids if doc_id is not None], default=None)


@pytest.mark.parametrize("options", [{}, {"prefix_chars": 1, "bitmap_bits": 4}])
def test_exact_duplicate_groups_match_brute_force(cluster_like, options):
    expected = [
        (
            doc_id,
            select_doc_id(max, doc_ids),
            len(doc_ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in group_by_key(EXACT_DUPLICATE_ROWS, ascii_lower).items()
        for doc_id in doc_ids
    ]
    result_df = exact_copies(
        documents(cluster_like, EXACT_DUPLICATE_ROWS), digest_all=True, **options
    )
    assert collect_sorted(
        result_df, "doc_id", "keep_id", "group_size", "text_sha256"
    ) == sort_rows(expected)


def test_hashes_only_texts_with_matching_length_and_prefix(spark):
    rows = [
        (1, f"{SHARED_PREFIX} one"),
        (2, f"{SHARED_PREFIX} two"),
        (3, f"one {SHARED_PREFIX}"),
        (4, f"{SHARED_PREFIX} three"),
    ]
    assert collect_sorted(
        exact_copies(documents(spark, rows)).dropna(), "doc_id", "kept"
    ) == [(1, True), (2, True)]


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_exact_dedup_keeps_one_unmodified_row_per_group(
    cluster_like, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    docs = documents(cluster_like, EXACT_DUPLICATE_ROWS)
    deduped_df = drop_exact_copies(docs)
    rows = collect_sorted(deduped_df)
    assert deduped_df.columns == docs.columns and set(rows) <= set(collect_sorted(docs))
    expected = [
        (select_doc_id(max, doc_ids), text)
        for text, doc_ids in group_by_key(EXACT_DUPLICATE_ROWS, ascii_lower).items()
    ]
    assert sort_rows((row[0], ascii_lower(row[1])) for row in rows) == sort_rows(
        expected
    )


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits))
        or "0",
        2,
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_ball_edges_yield_same_components_as_all_pairs(spark, distance):
    rng, fingerprints = random.Random(distance), [0]
    for _ in range(150):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                [0, 1, 2, 3, 17, 30, 31, 32, 33, 50, 62, 63], rng.randint(0, 6)
            )
        )
        fingerprints.append(
            rng.choice(fingerprints[-3:]) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    signed = [value - 2**64 * (value >> 63) for value in fingerprints]
    edges = collect_sorted(
        find_near_duplicate_edges(
            spark.createDataFrame([(value,) for value in signed], "fingerprint bigint"),
            distance,
        )
    )
    assert connected_components(signed, edges) == connected_components(
        signed, find_close_pairs(signed, distance)
    )


def test_rejects_excessive_hamming_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        find_near_duplicate_edges(spark.range(1).toDF("fingerprint"), 5)


def test_near_duplicate_groups_match_brute_force(cluster_like, tmp_path):
    rows = [*EDGE_CASE_ROWS, (30, "Two words"), (31, "two\nWORDS ")]
    rng = random.Random(0)
    edited_words = split_words(generate_text(7, 600))
    for doc_id in range(100, 160):
        edited_words[rng.randrange(600)] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(edited_words)))
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    components = connected_components(
        fingerprints.values(), find_close_pairs(fingerprints.values(), 2)
    )
    groups = group_by_key(rows, lambda text: components[fingerprints[text]])
    assert max(map(len, groups)) > 3

    docs = documents(cluster_like, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(
        queries.near_copy_groups(cluster_like, str(tmp_path))
    ) == sort_rows(
        (
            doc_id,
            f"{fingerprints[text]:016x}",
            select_doc_id(min, groups[components[fingerprints[text]]]),
        )
        for doc_id, text in rows
    )
    deduped_df = drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id") == sort_rows(
        (select_doc_id(min, doc_ids),) for doc_ids in groups.values()
    )


@pytest.mark.parametrize(
    "operator", [exact_copies, drop_exact_copies, near_copies, drop_near_copies]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
