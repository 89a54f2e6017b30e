"""Synthetic texts and small corpus tables for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df
from wardlight.llm.corpus import SCHEMAS

# Null, empty and blank texts, control characters, non-Latin scripts, and very long texts and words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\x00\x1c\u0085  ",
    "one",
    "ÉCOLE école İstanbul 日本語のテキスト 🙂🙂 é",
    "x" * 100_000,
    " ".join(f"w{n % 5000}" for n in range(400_000)),
]


def make_random_words(seed: object, n_words: int = 100) -> list[str]:
    """Generate deterministic random words. Different seeds are very unlikely to share any."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(n_words)
    ]


def documents(spark: SparkSession, texts: list, **columns: object) -> DataFrame:
    """Build documents from texts or word lists, with IDs from 0 and constant ``columns``."""
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    records = [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(joined_texts)
    ]
    return table(spark, "documents", records)


def table(spark: SparkSession, name: str, records: list) -> DataFrame:
    """Build a DataFrame with the named corpus table's schema from tuples or partial dicts."""
    return make_df(spark, SCHEMAS[name], records)


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python operator, which runs outside the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
