"""Synthetic documents and DataFrame helpers for tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba do fi gu ke lo mi na pe ru sa ti vo we zu çé ñö".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "two words",
    "😀 naïve café\x00\x0b終",
    "a" * 70_000,
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate a text of random lowercase pseudo-words with few duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40):x}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``. IDs default to a sequence starting at 0."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    columns = {"doc_id": doc_ids, "text": pa.array(texts, pa.string())}
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by the ``key`` column."""
    return df.toArrow().sort_by(key).to_pylist()
