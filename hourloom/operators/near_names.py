"""Similarity self-join: find all name pairs within edit distance 2 without a cross join.

Two lossless blocking strategies generate candidate pairs, which are verified by Levenshtein distance:

1. Segment blocking splits each name into three segments. Two edits leave at least one segment intact and
   near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). This generates about a dozen
   keys per name, regardless of length.
2. A segment such as " maintenance" can produce a very large block. Those names are matched on their
   deletion neighbourhoods instead: the variants obtained by deleting up to two characters, which are
   shared only by names a few edits apart.

The second strategy generates about length^2 / 2 keys per name, so it is used for blocks larger than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.operators.joins import skew_join
from hourloom.scratch import materialize
from hourloom.session import get_shuffle_partitions

MAX_EDITS = 2
_NUM_SEGMENTS = MAX_EDITS + 1


def _segment_alignments() -> Column:
    """Enumerate the possible offsets (`shift`) of an intact segment (`piece`) per length difference (`shorter`)."""
    return F.array(
        *[
            F.struct(
                F.lit(length_diff).alias("shorter"),
                F.lit(segment).alias("piece"),
                F.lit(shift).alias("shift"),
            )
            for length_diff in range(MAX_EDITS + 1)
            for segment in range(_NUM_SEGMENTS)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= MAX_EDITS - segment
        ]
    )


def _segment_keys(names: DataFrame) -> DataFrame:
    """Generate blocking keys for a name's three segments (`is_own`) and probe keys for names of no greater length."""
    length = F.length("name") - F.col("shorter")
    start, end = (
        F.floor(length * (F.col("piece") + n) / _NUM_SEGMENTS).cast("int")
        for n in (0, 1)
    )
    segment_text = F.substring("name", start + F.col("shift") + 1, end - start)
    return (
        names.select("scope", "name", F.inline(_segment_alignments()))
        .filter((length >= 0) & (start + F.col("shift") >= 0))
        .select(
            "scope",
            "name",
            F.xxhash64(length, "piece", segment_text).alias("key"),
            ((F.col("shorter") == 0) & (F.col("shift") == 0)).alias("is_own"),
        )
    )


def _delete_char(text: Column, pos_col: str) -> Column:
    """Delete the character at the 1-based position in `pos_col`. Position 0 leaves `text` unchanged."""
    return F.when(F.col(pos_col) == 0, text).otherwise(
        F.overlay(text, F.lit(""), pos_col, F.lit(1))
    )


def _deletion_keys(names: DataFrame) -> DataFrame:
    # The input is small but each name explodes into hundreds of keys, so AQE must not coalesce the partitions.
    repartitioned = names.repartition(
        get_shuffle_partitions(names.sparkSession), "scope", "name"
    ).distinct()
    deletions = repartitioned.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.length("name")))
    ).withColumn(
        "earlier",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("later") - 1, F.lit(0)))),
    )
    variant = _delete_char(_delete_char(F.col("name"), "later"), "earlier")
    return deletions.select(
        "scope", "name", F.xxhash64(variant).alias("key")
    ).distinct()


def _find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, condition: Column
) -> DataFrame:
    target_keys = targets.select("scope", "key", F.col("name").alias("other"))
    pairs = skew_join(probes, target_keys, ["key", "scope"], "inner", condition)
    return pairs.select(
        "scope",
        F.least("name", "other").alias("name"),
        F.greatest("name", "other").alias("other"),
    )


def find_similar_names(names: DataFrame) -> DataFrame:
    """Return pairs (`name` < `other`) within a `scope` whose edit distance (`edits`) is 1 or 2, in code points."""
    keys = _segment_keys(materialize(names.select("scope", "name").distinct()))
    is_large_block = F.count("*") > F.min(F.length("name")) ** 2 / 2
    blocks = (
        keys.filter("is_own")
        .groupBy("scope", "key")
        .agg(is_large_block.alias("is_crowded"))
    )
    keys = materialize(skew_join(keys, blocks, ["key", "scope"], "inner"))

    segment_keys = keys.filter(~F.col("is_crowded"))
    deletion_keys = materialize(
        _deletion_keys(keys.filter("is_crowded").select("scope", "name"))
    )
    segment_pairs = _find_candidate_pairs(
        segment_keys, segment_keys.filter("is_own"), F.col("name") != F.col("other")
    )
    deletion_pairs = _find_candidate_pairs(
        deletion_keys, deletion_keys, F.col("name") < F.col("other")
    )
    scored_pairs = segment_pairs.union(deletion_pairs).withColumn(
        "edits", F.levenshtein("name", "other", MAX_EDITS)
    )
    return scored_pairs.filter(F.col("edits") > 0).distinct()
