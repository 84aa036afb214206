"""Synthetic test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Texts that tend to break tokenizers: null, empty, whitespace-only and unusual code points.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00\x00 \x00",
    "no\xa0break space\x1f\x85",
    "ÉCOLE école İß 𠀀𠀁 👩‍👩‍👧 é",
]


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words. Repeated 5-grams are unlikely at the default vocabulary size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def replace_random_words(words: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random positions replaced by new words."""
    rng, edited = random.Random(seed), list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        edited[pos] = f"edit{seed}x{pos}"
    return edited


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from strings or word lists, with IDs from 0 and null metadata."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return make_df(spark, DOCUMENTS, list(enumerate(texts))).coalesce(2)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with output or internal names, and one that needs quoting."""
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in (*names, "_0", "a.b c")]
    )


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by the first column with nulls last."""
    table = df.toArrow()
    return table.sort_by(table.column_names[0]).to_pylist()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    """Return the five-word shingles. A shorter, non-empty text is a single shingle."""
    words = split_words(text, lower=True)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def brute_force_components(texts: list[str | None]) -> list[int]:
    """Label each text with its component's lowest index, linking all pairs with Jaccard >= 0.75."""
    shingle_sets, labels = list(map(shingles_of, texts)), list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[a] != labels[b]
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
