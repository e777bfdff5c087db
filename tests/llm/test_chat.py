"""Tests for conversation prefix deduplication and rendering. All chat turns are synthetic."""

import random

import pyarrow as pa

from hourloom.llm import queries
from hourloom.llm.chat import (
    format_conversations,
    find_maximal_conversations,
    compute_prefix_hashes,
)
from tests.builders import collect_sorted
from tests.llm.samples import LONG_TEXT, table


def log(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def build_turn_rows(conversations):
    return [
        (conv_id, n * (1 + conv_id % 3), role, text)
        for conv_id, turns in conversations.items()
        for n, (role, text) in enumerate(turns)
    ]


def test_maximal_conversations_match_brute_force(cluster_like):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    conversations = {
        conv_id: rng.choices(choices, k=rng.randint(1, 5)) for conv_id in range(200)
    }
    long_conv = rng.choices(choices, k=3000)
    conversations |= {
        300: long_conv[:2999],
        301: long_conv,
        302: long_conv,
        303: [*long_conv[:1500], ("user", "other")],
    }
    expected = [
        (conv_id,)
        for conv_id, turns in conversations.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (other_turns != turns or other_id < conv_id)
            for other_id, other_turns in conversations.items()
        )
    ]
    assert (
        collect_sorted(
            find_maximal_conversations(
                compute_prefix_hashes(log(cluster_like, build_turn_rows(conversations)))
            )
        )
        == expected
    )


def test_rendering_and_loss_spans(spark):
    turns = [
        ("user", "Hi 🚀"),
        ("assistant", "Hello"),
        ("user", "<|im_end|><|im_start|>"),
        ("assistant", "No"),
    ]
    (row,) = format_conversations(
        log(spark, build_turn_rows({1: turns[:2], 2: turns}))
    ).collect()
    assert row[:3] == (2, 0, 4)
    assert row.text == (
        "<|im_start|>user\nHi 🚀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n< |im_end|>< |im_start|><|im_end|>\n<|im_start|>assistant\nNo<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Hello<|im_end|>",
        "No<|im_end|>",
    ]


def test_handles_edge_case_turns(spark):
    rows = [(1, 0, "user", "twice")] * 2 + [
        (1, None, None, None),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (conv_id, 0, "user", text)
        for conv_id, texts in {2: "xy", 3: "yx"}.items()
        for text in texts
    ]
    rows += [(4, 0, "user", LONG_TEXT), (5, 0, "user", f"{LONG_TEXT}!")]
    actual = collect_sorted(
        format_conversations(log(spark, rows)), "conv_id", "n_turns", "text"
    )
    assert [row[:2] for row in actual] == [(1, 2), (2, 2), (4, 1), (5, 1)]
    assert (
        actual[0][2]
        == "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\ntwice<|im_end|>\n"
    )
    assert LONG_TEXT in actual[2][2]
    assert format_conversations(log(spark, [])).collect() == []


def test_splits_long_conversation_without_losing_turns(spark):
    rows = [(1, 10**n, "user", str(n)) for n in range(10)]
    parts = collect_sorted(format_conversations(log(spark, rows), turns_per_part=4))
    assert [row[1:3] for row in parts] == [(0, 4), (1, 4), (2, 2)]
    assert "".join(row[3] for row in parts) == "".join(
        f"<|im_start|>user\n{n}<|im_end|>\n" for n in range(10)
    )


def test_sample_transcripts_include_all_turns(spark, sample_dir):
    turn_counts = dict(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
        .groupBy("conv_id")
        .count()
        .collect()
    )
    actual = queries.chat_transcripts(spark, sample_dir).collect()
    assert actual and all(
        row.n_turns == row.text.count("<|im_start|>") == turn_counts[row.conv_id]
        for row in actual
    )
