"""Small document tables for the tests.  All texts are made up, the secrets in them too."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone Licht maison über Straße naïve 東京 данные apple Berg window 42 don't co-op x été".split()

ODD_TEXTS = [
    None,
    "",
    "   \t\n ",
    "one",
    "Two words",
    "ends with blanks  \n",
    "no\x1cbreak here   wide",
    "emoji 👩‍💻🏽 and é accents ﬁ İstanbul",
    "=" * 300 + " " * 40 + "-" * 7,
    "<|endoftext|>inside<|endoftext|> text",
    "\x00 zero \x00 bytes",
    "a" * 5000,
]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """Rows with ``doc_id`` and ``text`` and further columns named like those that operators add."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "x", 1, "y") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, length int, fingerprint string").repartition(3)
