"""Helpers for building small test corpora. All texts are synthetic."""

import random
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string"

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "document",
        "places",
        "digest",
        "size",
        "id",
        "pattern",
        "chunks",
        "lines",
    ),
    *("found", "x", "_record", "_removed", "odd.name"),
)


def documents(spark: SparkSession, rows, schema: str = SCHEMA) -> DataFrame:
    """Create a DataFrame from row tuples, or from texts that are assigned ids starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    distinct_rows = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert [tuple(row) for row in distinct_rows] == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ]


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2), 30)
    return words


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def shingle_set(text: str | None, shingle_size: int = 5) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_clusters(
    texts: dict[int, str | None], threshold_percent: int = 80, shingle_size: int = 5
) -> dict:
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            new_label, old_label = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                doc: new_label if label == old_label else label
                for doc, label in clusters.items()
            }
    return clusters
