"""Helpers for reading corpus tables and applying filter decisions to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.text import text_key, sanitize_text
from hourloom.operators.joins import skew_join
from hourloom.scratch import materialize

# Composite key that identifies a document even if ids are null or duplicated.
DOC_KEY = ["doc_id", "text_key"]

BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a sanitized, non-null `text`."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Broadcast a DataFrame of `count` fixed-width records, up to BROADCAST_ROWS. Larger ones use a shuffle join."""
    return F.broadcast(df) if count <= BROADCAST_ROWS else df


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the DOC_KEY columns and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(
        "doc_id", text_key().alias("text_key"), F.struct("*").alias("row")
    )


def filter_and_deduplicate(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` flagged `kept` in `decisions`, deduplicated by DOC_KEY.

    `decisions` has the DOC_KEY of every input row. Only rejected or duplicated keys are joined to the documents,
    so no text is shuffled as long as those keys are few enough to broadcast.
    """
    key_counts = decisions.groupBy(*DOC_KEY, "kept").count()
    flagged_keys = materialize(key_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    n_flagged, n_duplicated = flagged_keys.agg(F.count("*"), F.count_if("kept")).first()

    def filter_by_keys(keys_df: DataFrame, count: int, how: str) -> DataFrame:
        keys_df = broadcast_if_small(keys_df.select(*DOC_KEY), count)
        return skew_join(
            wrap_rows_with_key(docs), keys_df, DOC_KEY, how, nulls_match=True
        )

    result = filter_by_keys(flagged_keys, n_flagged, "left_anti")
    if n_duplicated:
        duplicates = filter_by_keys(
            flagged_keys.filter("kept"), n_duplicated, "left_semi"
        ).groupBy(*DOC_KEY)
        result = result.unionByName(
            duplicates.agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
        )
    return result.select("row.*")
