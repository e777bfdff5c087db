"""Near-duplicate detection with SimHash, using meet-in-the-middle Hamming ball hashing to find edges.

Two fingerprints are within Hamming distance d if and only if some value is within half of d of both (rounded up for
one and down for the other). Each distinct fingerprint therefore emits every variant in its half-radius Hamming ball,
and fingerprints that share a variant are linked. The number of fingerprints per variant is bounded by the ball size,
so heavily duplicated texts do not create hot shuffle keys.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.llm.corpus import DOC_KEY, filter_and_deduplicate, select_texts
from hourloom.llm.tasks import Batches, RaggedArray, map_batches, lengths_to_offsets
from hourloom.llm.text import text_key
from hourloom.operators.graph import connected_components
from hourloom.operators.joins import skew_join
from hourloom.scratch import materialize
from hourloom.session import get_shuffle_partitions

HASH_SEED = 42
MAX_HAMMING_DISTANCE = 4


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    # On bytes, `lower` and `split` only recognise ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        doc_hashes = [
            _shingle_hashes(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        shingle_counts = np.array([len(hashes) for hashes in doc_hashes])
        hashes, offsets = np.concatenate(doc_hashes), lengths_to_offsets(shingle_counts)
        fingerprints = np.zeros(len(doc_hashes), np.uint64)
        for bit in range(32):
            # Count two bit positions per sum, one in each 32-bit half of the integer.
            bit_counts = RaggedArray((hashes >> bit) & (2**32 + 1), offsets).sums()
            fingerprints |= (2 * (bit_counts % 2**32) > shingle_counts).astype(
                np.uint64
            ) << bit
            fingerprints |= (2 * (bit_counts >> 32) > shingle_counts).astype(
                np.uint64
            ) << (bit + 32)
        yield batch.select(DOC_KEY).append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each row's SimHash `fingerprint`: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than `shingle_words` forms a
    single shingle. Null and blank texts have fingerprint 0.
    """
    keyed_texts = select_texts(docs).withColumn("text_key", text_key())
    schema = "doc_id bigint, text_key bigint, fingerprint bigint"
    return map_batches(
        keyed_texts, partial(_fingerprint_batches, shingle_words), schema
    )


def _hamming_ball_masks(radius: int) -> list[int]:
    bit_flips = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    return (
        np.array([sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64)
        .view(np.int64)
        .tolist()
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (`a`, `b`) with the same connectivity as all `fingerprint` pairs within `max_distance`.

    Fingerprints that share a variant are linked to a single hub rather than pairwise. The hub is the smallest
    fingerprint within `max_distance // 2` of the variant. It is within `max_distance` of all the others, so
    connected components are preserved.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"ball hashing takes a distance from 0 to {MAX_HAMMING_DISTANCE}, not {max_distance}"
        )
    masks = F.from_json(
        F.lit(str(_hamming_ball_masks((max_distance + 1) // 2))), "array<bigint>"
    )
    # Repartition explicitly: AQE would size tasks by the fingerprints, not the much larger set of exploded variants.
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints.sparkSession))
    )
    exploded = distinct.withColumn("mask", F.explode(masks))
    variants = exploded.select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "mask"
    )
    original = F.col("variant").bitwiseXOR(F.col("mask"))
    hub = F.min(F.when(F.bit_count("mask") <= max_distance // 2, original)).over(
        Window.partitionBy("variant")
    )
    candidates = (
        variants.select(hub.alias("a"), original.alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    return candidates.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    )


def near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near-duplicates into connected components, linking fingerprints at most `max_distance` bits apart.

    Returns one row per input row, with `doc_id`, `fingerprint`, `component_id` (the group's smallest id), `kept`
    (whether this is that canonical document) and `text_key`. Texts are never truncated, and null and blank texts
    are duplicates of each other. A row with a null id is kept only if all ids in its group are null. Rows with the
    same id and text get the same result. Empty input produces empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    member = F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY)
    labelled = skew_join(fingerprints, components, ["fingerprint"]).select(
        "fingerprint",
        member.alias("member"),
        F.coalesce("component", "fingerprint").alias("component"),
    )
    canonical_docs = labelled.groupBy("component").agg(F.min("member").alias("keeper"))
    return skew_join(labelled, canonical_docs, ["component"]).select(
        "member.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("member").eqNullSafe(F.col("keeper")).alias("kept"),
        "member.text_key",
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per `near_copies` group, preserving all columns."""
    return filter_and_deduplicate(docs, near_copies(docs, shingle_words, max_distance))
