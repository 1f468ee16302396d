"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "I'm sure they'll've said it's 42.5%!  \n\n  Twice.\r\n",
    "Ünï ÇÖDÉ İß e\u0301 漢字かな。한글 👩‍👩‍👧 ١٢٣ ½",
    "no\u00a0break\u2028and\x85more\x1cseparators\u3000here\ufeff \x00 end",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  <|endoftext| c",
    "\ua7ce's a\u0558's \U000323b0's new letters",
]

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = """
    key Value fields row lines place node cell bucket hash count token address found all_matches
    signals votes toxic score host path rule verdict n_words n_lines matches token_ids decoded
""".split()


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Build a documents DataFrame with three partitions. Ids default to a sequence from 0."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that may cause name collisions, each set to the literal ``extra``."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CLASHING_COLUMNS, "odd.name"])
    )


def assert_extra_columns_unchanged(
    result: DataFrame, replaced: Iterable[str] = ()
) -> None:
    """Assert that each extra column not in ``replaced`` appears once and is unchanged."""
    names = [
        f"`{name}`" for name in [*CLASHING_COLUMNS, "odd.name"] if name not in replaced
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert {value for row in result.select(names).collect() for value in row} == {
        "extra"
    }


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences that mix synthetic words with English stop words."""
    syllables = "ba den fi gor hu lam mer no pri sol ta ver".split()
    words = []
    while len(words) < n_words:
        sentence = [
            (
                rng.choice(["the", "of", "and", "in", "to"])
                if rng.random() < 0.3
                else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            )
            for _ in range(min(rng.randint(4, 14), n_words - len(words)))
        ]
        words += f"{' '.join(sentence).capitalize()}.".split()
    return " ".join(words)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its component, using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
