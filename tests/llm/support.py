"""Small test corpora and pure-Python reference implementations of shared steps. All text is synthetic."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.llm.corpus import SCHEMAS
from tests.support import frame

SYLLABLES = "ka lo mi ren tas vel or shi pun dra es quo ny bec ith um zal fer".split()
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = "row version digest fingerprint lines leaks score node length shard root blob_id".split()


def prose(seed, num_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def to_string_array(texts) -> pa.Array:
    return pa.array(list(texts), pa.string())


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    full_rows = [
        (doc_id, text, "xx", "test", text and len(text) or 0) for doc_id, text in rows
    ]
    return frame(spark, SCHEMAS["documents"], *full_rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate IDs and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, "12345 !?"),
        (9005, prose("long", 40_000)),
        (9006, prose("twice", 30)),
        (9006, prose("twice", 30)),
        (9006, prose("same id", 30)),
        (None, prose("no id", 30)),
        (-9007, "𝔘ñí 漢字 \0 é 😀"),
    ]


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to its connected component by checking all pairs."""
    root = {node: node for node in nodes}
    for a, b in itertools.combinations(root, 2):
        if root[a] != root[b] and has_edge(a, b):
            low, high = sorted((root[a], root[b]))
            root.update({node: low for node in root if root[node] == high})
    return root


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
