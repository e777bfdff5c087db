"""Small test corpora. All texts, languages and chat turns in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa

# Names that collide with the operators' internal or output columns.
COLLIDING_COLUMN_NAMES = """
    row text_key doc words word span spans count length position score kept fingerprint member mask hash
    component digest start ids n_words toxic rank draw size part prefix
""".split() + ["a.b"]

SYLLABLES = {
    "aa": "th er on an ing wh ed ly ou ea".split(),
    "bb": "sch ung keit pf tz ü ä ein lich ver".split(),
    "cc": "eau oi é è ç aux elle ier ê qu".split(),
    "dd": "до ра ни ко ст ов ый ть же лю".split(),
}

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text(1, 150_000)

# Nulls, blanks, a 1 MB text, duplicate rows, duplicate and null ids, and int64 boundary ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "12 + 34 = 46"),
    (5, LONG_TEXT),
    (6, generate_text(2, 40)),
    (6, generate_text(2, 40)),
    (7, generate_text(3, 40)),
    (7, generate_text(4, 40)),
    (None, generate_text(5, 40)),
    (None, generate_text(3, 40)),
    (None, None),
    (8, "É é İ ß 🚀 a\0b\x1f\x85 é"),
    (-(2**63), generate_text(6, 30).upper()),
    (2**63 - 1, generate_text(6, 30)),
]


def table(spark, rows, partitions: int = 3, **columns: pa.DataType):
    """Create a repartitioned DataFrame from rows, with the given columns plus COLLIDING_COLUMN_NAMES."""
    data = {
        name: pa.array([row[n] for row in rows], dtype)
        for n, (name, dtype) in enumerate(columns.items())
    }
    extras = {
        name: pa.array([name] * len(rows), pa.string())
        for name in COLLIDING_COLUMN_NAMES
        if name not in columns
    }
    return spark.createDataFrame(pa.table(data | extras)).repartition(partitions)


def documents(spark, rows, partitions: int = 3):
    return table(spark, rows, partitions, doc_id=pa.int64(), text=pa.string())


def labelled_documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted`, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
