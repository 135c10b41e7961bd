"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string"
SYLLABLES = "ba de fi go hu ka le mi no pu".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    """block component count digest end found kept kind label length offset rank row
    score size start target times value weight""".split()
)


def documents(spark: SparkSession, rows: Iterable[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame from texts or row dicts, with IDs starting at 0.

    Extra columns are added to expose name collisions with the operators' internal columns.
    """
    records = (
        {"doc_id": doc_id} | (row if isinstance(row, dict) else {"text": row})
        for doc_id, row in enumerate(rows)
    )
    extra_cols = {name: lit("extra") for name in CLASHING_COLUMNS}
    return make_df(spark, DOCUMENTS, records).withColumns(extra_cols)


def make_labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, label int", enumerate(values))


def random_words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    punctuation = [""] * 9 + [",", "."]
    return " ".join(
        word + rng.choice(punctuation) for word in random_words(rng, num_words)
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, computed by merging sets."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]
