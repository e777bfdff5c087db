"""Convert conversation logs to training text, dropping snapshots that are prefixes of longer conversations.

A service that logs the whole conversation after every exchange stores each early turn many times. Every turn gets
a rolling prefix hash, and a conversation whose final hash matches a non-final hash of another is a redundant
snapshot. Only hashes are shuffled to find these; the text is shuffled once, for rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.llm.corpus import broadcast_if_small
from hourloom.llm.text import span, sanitize_text
from hourloom.operators.joins import skew_join
from hourloom.operators.ordered import (
    running_count_before,
    group_total,
    scan,
    running_sum_before,
)
from hourloom.scratch import materialize

UNKNOWN_ROLE = "unknown"

_TURN_KEY = ["conv_id", "turn", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `opening`, the role, a newline, the text, `closing` and a newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in a text or role by inserting a space, so that it cannot inject extra turns."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def render(self, turn: Column) -> Column:
        """Render a single turn as text."""
        return F.concat(
            F.lit(self.opening),
            turn["role"],
            F.lit("\n"),
            turn["text"],
            F.lit(f"{self.closing}\n"),
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the rendered character spans to train on: the text and closing marker of each `trained_role` turn."""

        def merge_turn(acc: Column, turn: Column) -> Column:
            start = acc["at"] + len(self.opening) + F.length(turn["role"]) + 1
            end = start + F.length(turn["text"]) + len(self.closing)
            new_spans = F.when(
                turn["role"] == self.trained_role,
                F.concat(acc["spans"], F.array(span(start, end))),
            )
            return F.struct(
                (end + 1).alias("at"), new_spans.otherwise(acc["spans"]).alias("spans")
            )

        initial = F.struct(
            F.lit(0).alias("at"),
            F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        )
        return F.aggregate(turns, initial, merge_turn)["spans"]


def _hash_turns(conversations: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role")
    turns = conversations.select(
        "conv_id", "turn", role, sanitize_text().alias("text")
    ).dropna(subset=["conv_id"])
    return turns.withColumn(
        "digest",
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)),
    )


def compute_prefix_hashes(conversations: DataFrame) -> DataFrame:
    """Return each distinct turn's `position`, its `prefix` hash over the turns up to it, and an `is_last` flag.

    The hash is two running sums of 64-bit hashes of position and content. Sums carry over from one slice of a
    conversation to the next, so even a heavily skewed conversation is not sorted in a single task.
    """
    turns = materialize(_hash_turns(conversations).select(*_TURN_KEY).distinct())
    indexed = scan(
        turns,
        ["conv_id"],
        ["turn", "digest"],
        position=running_count_before(),
        n_turns=group_total(F.lit(1)),
    )
    hashes = {
        name: F.xxhash64(F.lit(name), "position", "digest").cast("decimal(28,0)")
        for name in ("low", "high")
    }
    hashed = materialize(indexed.withColumns(hashes))
    summed = scan(
        hashed,
        ["conv_id"],
        ["position"],
        **{f"{name}_before": running_sum_before(name) for name in hashes},
    )
    prefix = F.concat_ws(
        ":", "position", *[F.col(f"{name}_before") + F.col(name) for name in hashes]
    )
    is_last = F.col("position") == F.col("n_turns") - 1
    return summed.select(
        *_TURN_KEY, "position", prefix.alias("prefix"), is_last.alias("is_last")
    )


def find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the `conv_id` of each conversation that is not a prefix of a longer one.

    `prefixes` is the output of `compute_prefix_hashes`. Among identical conversations, the smallest id is kept.
    """
    final_hashes = (
        prefixes.filter("is_last")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes = prefixes.filter(~F.col("is_last")).select("prefix").distinct()
    return final_hashes.join(proper_prefixes, "prefix", "left_anti").select("conv_id")


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render the maximal conversations in a log with columns `conv_id`, `turn`, `role` and `text`.

    Each output row has `conv_id`, `part`, `n_turns`, the rendered `text` and its `loss_spans` as character offsets.
    A part has up to `turns_per_part` turns, so a very long conversation is split across rows rather than truncated.

    Conversations are compared by their roles and full texts in turn order; the turn numbers themselves are ignored.
    Duplicate rows count once. Distinct turns that share a number are all kept, ordered by hash, and turns with a
    null number sort first. A null text becomes an empty string and a null role becomes `unknown`. Turns with a null
    `conv_id` are dropped. Empty input returns no rows.
    """
    prefixes = materialize(compute_prefix_hashes(conversations))
    maximal = materialize(find_maximal_conversations(prefixes))
    turns = skew_join(
        _hash_turns(conversations),
        broadcast_if_small(maximal, maximal.count()),
        ["conv_id"],
        "left_semi",
    )
    # Only turns beyond the first part need a position lookup; the rest default to part 0.
    overflow = prefixes.filter(F.col("position") >= turns_per_part).select(
        *_TURN_KEY, "position"
    )
    indexed = skew_join(
        turns,
        broadcast_if_small(overflow, overflow.count()),
        _TURN_KEY,
        nulls_match=True,
    )
    part = F.coalesce(F.floor(F.col("position") / turns_per_part), F.lit(0)).alias(
        "part"
    )
    turn = F.struct(
        "turn",
        "digest",
        *[template.defuse(F.col(name)).alias(name) for name in ("role", "text")],
    )
    grouped = indexed.groupBy("conv_id", part).agg(
        F.sort_array(F.array_distinct(F.collect_set(turn))).alias("turns")
    )
    return grouped.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", template.render), "").alias("text"),
        template.loss_spans(F.col("turns")).alias("loss_spans"),
    )
