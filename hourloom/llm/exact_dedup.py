"""Exact deduplication by progressive refinement: compare length, then a prefix hash, then a full-text hash.

Each step only considers groups that still have multiple members after the previous step. Only lengths and hashes
are shuffled, never the text, and duplicate counts are aggregated before the shuffle. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.llm.corpus import filter_and_deduplicate, select_texts
from hourloom.llm.text import ascii_lower, text_key
from hourloom.operators.joins import skew_join
from hourloom.scratch import materialize


def _prefix_hash(prefix_chars: int) -> Column:
    return F.xxhash64(ascii_lower(F.substring("text", 1, prefix_chars)))


def _find_duplicate_keys(counts: DataFrame, *keys: str) -> DataFrame:
    return (
        counts.groupBy(*keys)
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > 1)
        .select(*keys)
    )


def find_candidate_groups(texts: DataFrame, prefix_chars: int) -> DataFrame:
    """Return the (`length`, `prefix_hash`) pairs shared by more than one text."""
    group_keys = [
        F.octet_length("text").alias("length"),
        _prefix_hash(prefix_chars).alias("prefix_hash"),
    ]
    counts = materialize(texts.groupBy(*group_keys).count())
    same_length = skew_join(
        counts, _find_duplicate_keys(counts, "length"), ["length"], "left_semi"
    )
    return _find_duplicate_keys(same_length, "length", "prefix_hash")


def _with_candidate_flag(
    texts: DataFrame, prefix_chars: int, bitmap_bits: int
) -> DataFrame:
    """Add a `survives` flag that is true for all members of candidate groups, plus a few false positives.

    The groups are broadcast as a fixed-size bitmap, so the broadcast has at most `bitmap_bits` / 64 rows.
    """

    def locate_bit(length: Column, prefix_hash: Column) -> list[Column]:
        bit_index = F.pmod(F.xxhash64(length, prefix_hash), F.lit(bitmap_bits))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        return [F.shiftright(bit_index, 6).alias("word"), mask.alias("mask")]

    groups = find_candidate_groups(texts, prefix_chars).select(
        *locate_bit(F.col("length"), F.col("prefix_hash"))
    )
    bitmap = groups.groupBy("word").agg(F.bit_or("mask").alias("bits"))
    indexed = texts.select(
        "*", *locate_bit(F.octet_length("text"), _prefix_hash(prefix_chars))
    )
    is_candidate = F.coalesce(F.col("bits").bitwiseAND(F.col("mask")), F.lit(0)) != 0
    return indexed.join(F.broadcast(bitmap), "word", "left").select(
        *texts.columns, is_candidate.alias("survives")
    )


def exact_copies(
    docs: DataFrame,
    digest_all: bool = False,
    prefix_chars: int = 128,
    bitmap_bits: int = 2**26,
) -> DataFrame:
    """Group texts that are identical after lower-casing A to Z, marking the largest `doc_id` of each group as kept.

    Returns one row per input row, with `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_key`.
    Unless `digest_all` is set, a text found to be unique by its length or prefix is not hashed and has a null
    digest. `prefix_chars` and `bitmap_bits` only affect how many texts are hashed, never the grouping.

    Null text is treated as empty, and texts are never truncated. A null id sorts before all other ids. Rows with
    the same id and text each count towards `group_size` and get the same `kept` value. Empty input returns no rows.
    """
    flagged = _with_candidate_flag(select_texts(docs), prefix_chars, bitmap_bits)
    digest = F.when(
        F.col("survives") | F.lit(digest_all), F.sha2(ascii_lower(F.col("text")), 256)
    )
    member = F.struct("doc_id", text_key().alias("text_key"))
    hashed = materialize(
        flagged.select(member.alias("member"), "survives", digest.alias("text_sha256"))
    )

    candidates = hashed.filter("survives")
    groups = candidates.groupBy("text_sha256").agg(
        F.max("member").alias("keeper"), F.count("*").alias("group_size")
    )
    singletons = hashed.filter(~F.col("survives")).withColumns(
        {"keeper": F.col("member"), "group_size": F.lit(1)}
    )
    grouped = skew_join(candidates, groups, ["text_sha256"], "inner").unionByName(
        singletons
    )
    return grouped.select(
        "member.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        F.col("member").eqNullSafe(F.col("keeper")).alias("kept"),
        "text_sha256",
        "member.text_key",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate to exactly one row per `exact_copies` group, preserving all columns."""
    return filter_and_deduplicate(docs, exact_copies(docs))
