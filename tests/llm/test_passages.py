"""Tests for substring deduplication and benchmark decontamination against brute-force reference implementations."""

import random
import re

import pyarrow as pa
import pytest

from hourloom.filesystem import list_folder
from hourloom.llm import corpus, kmers
from hourloom.llm.decontamination import (
    measure_contamination,
    remove_benchmark_spans,
    drop_contaminated,
)
from hourloom.llm.kmers import find_repeated_edges
from hourloom.llm.substrings import compact_paths, remove_repeated_spans
from hourloom.scratch import get_shared_dir
from tests.builders import collect_sorted, session_settings
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    benchmark,
    documents,
    sort_rows,
    generate_text,
    split_words,
)

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}


def generate_repetitive_docs(seed, n_docs, alphabet="abc"):
    """Generate documents from a tiny vocabulary so their k-mer graph has many branches and cycles."""
    rng = random.Random(seed)
    return [
        (n - 9, " ".join(rng.choices(alphabet, k=rng.randint(0, 40))))
        for n in rng.sample(range(99), n_docs)
    ]


def reference_remove_repeats(rows, k):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in sort_rows(rows)]
    first_doc_by_kmer, result = {}, []
    for doc_id, words in tokenized:
        removed = set()
        for start in range(len(words) - k + 1) if doc_id is not None else ():
            if (
                first_doc_by_kmer.setdefault(tuple(words[start : start + k]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + k))
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return sort_rows(result)


def run_remove_repeats(docs, k):
    deduped_rows = remove_repeated_spans(docs, k).collect()
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_rows
    )


@pytest.mark.parametrize("k", [1, 4, 7])
def test_overlapping_repeats_match_brute_force(spark, k):
    rows = generate_repetitive_docs(k, 40) + [
        (200, "a " * 30),
        (201, "a b " * 20),
        (202, "b a " * 25),
        (203, "a " * 9),
    ]
    with session_settings(spark, SMALL_BATCHES):
        assert run_remove_repeats(
            documents(spark, rows), k
        ) == reference_remove_repeats(rows, k)


def test_edge_case_rows_match_brute_force_without_broadcast(cluster_like, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
    rows = EDGE_CASE_ROWS + [
        (20, f"new {LONG_TEXT[-900:]}"),
        (21, generate_text(2, 40).replace(" ", "\t\n")),
        (22, generate_text(4, 40)),
    ]
    rows += [
        (23, generate_text(5, 40)),
        (24, generate_text(2, 12)),
        *[(100 + n, f"{n} {generate_text(8, 60)} {n}") for n in range(200)],
    ]
    assert run_remove_repeats(
        documents(cluster_like, rows), 13
    ) == reference_remove_repeats(rows, 13)


def test_span_removal_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " x y z\n"), (2, "one\n\ntwo x  y z three\tfour")]
    assert collect_sorted(
        remove_repeated_spans(documents(spark, rows), 3), "text", "removed"
    ) == [
        (" x y z\n", []),
        ("one\n\ntwo three\tfour", [(2, 5)]),
    ]


def test_only_removal_spans_remain_staged_in_shared_dir(spark):
    def list_staging_dirs():
        return {
            name
            for name in list_folder(spark, get_shared_dir(spark))
            if name.startswith("stage")
        }

    dirs_before = list_staging_dirs()
    assert (
        remove_repeated_spans(
            documents(spark, generate_repetitive_docs(0, 9)), 3
        ).count()
        == 9
    )
    assert (
        len(list_staging_dirs() - dirs_before) == 1
        and dirs_before <= list_staging_dirs()
    )


def build_walk_input(spark, rows):
    return (
        documents(spark, rows)
        .select("doc_id", "text")
        .withColumnRenamed("doc_id", "doc")
    )


def test_compacted_paths_split_only_at_branch_points(spark):
    passage = [f"w{n}" for n in range(100)]
    rows = [(n, " ".join([f"start{n}", *passage])) for n in range(5)] + [
        (9, " ".join([*passage[:40], "elsewhere"]))
    ]
    assert collect_sorted(
        compact_paths(find_repeated_edges(build_walk_input(spark, rows), 13)), "n_edges"
    ) == [(28,), (60,)]


def test_multi_pass_shuffle_matches_single_pass(spark):
    texts_df = build_walk_input(spark, generate_repetitive_docs(0, 60))
    assert collect_sorted(
        find_repeated_edges(texts_df, 5, bucket_bytes=200, fan_out=3)
    ) == collect_sorted(find_repeated_edges(texts_df, 5))


def test_deduplicates_kmers_across_batches():
    batches = [
        pa.record_batch({"doc": [doc_id], "text": ["a b c d e f"]})
        for doc_id in range(59, 9, -1)
    ]
    shuffle_batches = kmers._send(
        k=3, share=0, n_shares=1, n_buckets=9, reach=3, batches=batches
    )
    first_occurrences, colours, repeats = kmers._deserialize_blocks(
        kmers._split_blocks(n_buckets=9, reach=1, batches=shuffle_batches)
    )
    assert sorted(first_occurrences[1:].T.tolist()) == [
        [10, position] for position in range(4)
    ]
    assert (colours.shape[1], repeats.shape[1]) == (4, 49 * 4)


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_handles_corpus_without_kmers(spark, rows):
    assert run_remove_repeats(documents(spark, rows), 13) == reference_remove_repeats(
        rows, 13
    )


def normalize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_overlap(rows, items, k):
    ngram_index = {}
    for item_id, words in [(item_id, normalize_words(text)) for item_id, text in items]:
        for start in range(max(len(words) - k + 1, 1)) if words else ():
            ngram_index.setdefault(tuple(words[start : start + k]), set()).add(item_id)
    result = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}:
        words = normalize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                20 * len(hit_positions) >= len(words) > 0,
            )
        )
    return sort_rows(result)


def reported(spark, rows, items, *args, **kwargs):
    report_df = measure_contamination(
        documents(spark, rows), benchmark(spark, items), *args, **kwargs
    )
    return collect_sorted(
        report_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": 8000}])
def test_overlapping_hits_match_brute_force_regardless_of_scan_count(
    cluster_like, options
):
    rows = generate_repetitive_docs(1, 60, "abcd")
    items = [
        *generate_repetitive_docs(2, 8, "abcd"),
        (100, "D, d; D!"),
        (101, "a b a b a"),
    ]
    assert reported(cluster_like, rows, items, 6, **options) == reference_overlap(
        rows, items, 6
    )


def test_edge_case_documents_and_benchmark_items_match_brute_force(spark):
    items = [
        (9, LONG_TEXT[-400:]),
        (10, LONG_TEXT[:400].upper()),
        (10, generate_text(3, 14)),
        (None, generate_text(2, 20)),
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "34"),
        (3, "34"),
        (4, "İ ß"),
        (5, "i ß"),
        (6, "34 46 57"),
    ]
    assert reported(spark, EDGE_CASE_ROWS, items) == reference_overlap(
        EDGE_CASE_ROWS, items, 13
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), ([(1, "a text")], []), ([], [])]
)
def test_contamination_report_handles_empty_tables(spark, rows, items):
    assert reported(spark, rows, items) == reference_overlap(rows, items, 13)


def test_drops_contaminated_documents_and_removes_benchmark_spans(spark):
    rows = [(1, "Before: RED, green-blue. After!")]
    rows += [(2, "red green blue" + " x" * 57), (3, "red green blue" + " x" * 58)]
    docs = documents(
        spark,
        [
            *rows,
            rows[0],
            (4, None),
            (4, None),
            (None, "red green blue"),
            (None, "clean"),
        ],
    )
    report_df = measure_contamination(docs, benchmark(spark, [(1, "red green blue")]))
    filtered_df = drop_contaminated(docs, report_df)
    cleaned_df = remove_benchmark_spans(docs, report_df)
    assert filtered_df.columns == cleaned_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id", "text") == [
        (None, "clean"),
        rows[2],
        (4, None),
        (4, None),
    ]
    assert (
        collect_sorted(cleaned_df.filter("doc_id IN (1, 4)"), "text")
        == [(None,)] * 2 + [("Before: After!",)] * 2
    )
