"""Tests for quotient filter counting and collocation mining against brute-force n-gram counts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, with_conflicting_columns
from tillflow.llm import collocations
from tillflow.llm.collocations import ShardingConfig
from tillflow.llm.quotient_filter import Counts, Permutation, QuotientFilter

SCHEMA = "lang string, text string"


def reference_collocations(
    rows, min_count: int, contained_percent: int = 100
) -> list[tuple]:
    counts_by_lang, results = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, 6):
                counts_by_lang[lang or "und"].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        frequent = {
            f" {' '.join(w)} ": (w, freq)
            for w, freq in counts.items()
            if len(w) > 1 and freq >= min_count
        }
        for phrase, (words, freq) in frequent.items():
            superstring_freqs = (
                f
                for other, (_, f) in frequent.items()
                if phrase in other and phrase != other
            )
            if not any(100 * f >= contained_percent * freq for f in superstring_freqs):
                splits = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                scores = (
                    1000 * freq * total_words // (left * right)
                    for left, right in splits
                )
                score, split = min(zip(scores, splits), key=lambda pair: pair[0])
                results.append((lang, phrase[1:-1], freq, *split, total_words, score))
    return sort_rows(results)


@pytest.mark.parametrize(
    ("size", "id_bits"), [(2, 2), (3, 5), (4, 16), (5, 18), (5, 33)]
)
@pytest.mark.parametrize("shard_bits", [0, 4])
def test_merged_filters_preserve_all_ngrams_and_counts(size, id_bits, shard_bits):
    rng = np.random.default_rng(3)
    permutation = Permutation(size, id_bits)
    ngram_pool = rng.integers(2**id_bits, size=(3000, size))
    ngrams = ngram_pool[rng.zipf(1.3, 90_000) % len(ngram_pool)]
    shards = defaultdict(list)
    for batch in np.array_split(ngrams, [0, 1, 80_000]):
        batch_counts = Counts.of(permutation.keys(batch.T))
        for shard_filter in QuotientFilter.shards_of(
            batch_counts, permutation.widths, shard_bits
        ):
            shards[shard_filter.shard].append(shard_filter.entries(permutation.widths))
    assert len(shards) == 2**shard_bits
    actual = [
        (tuple(ids), count)
        for keys, counts in map(Counts.merged, shards.values())
        for ids, count in zip(permutation.ids(keys).tolist(), counts.tolist())
    ]
    assert sorted(actual) == sorted(Counter(map(tuple, ngrams.tolist())).items())


def test_keys_differing_after_first_limb_are_counted_separately():
    keys = np.array([[7, 7, 3, 7, 7], [2, 1, 9, 2, 1], [0, 0, 0, 0, 5]], np.uint64)
    key_counts = Counts.of(keys)
    assert key_counts.keys.T.tolist() == [[3, 9, 0], [7, 1, 0], [7, 1, 5], [7, 2, 0]]
    assert key_counts.counts.tolist() == [1, 1, 1, 2]


def test_filter_with_counts_is_smaller_than_raw_ids():
    permutation = Permutation(3, 16)
    ids = np.random.default_rng(4).integers(2**16, size=(3, 60_000))
    keys, _ = Counts.of(permutation.keys(ids))
    counts = np.where(np.arange(60_000) % 1000, 1, 2**62)
    (shard_filter,) = QuotientFilter.shards_of(
        Counts(keys, counts), permutation.widths, 0
    )
    assert sum(len(buffer) for buffer in shard_filter[3:]) < 0.75 * 6 * 60_000
    assert (shard_filter.entries(permutation.widths).counts == counts).all()


@pytest.mark.parametrize(
    ("percent", "sharding"), [(100, ShardingConfig()), (60, ShardingConfig(500, 2, 64))]
)
def test_mine_matches_reference_on_edge_cases_regardless_of_sharding(
    spark, chance, percent, sharding
):
    fragments = [
        *"aAbcdÉé",
        "x\xa0y",
        "New York City",
        "as a matter of fact it",
        "la la la",
        "-",
    ]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\n", "\v", "?!"]

    def random_text(length: int) -> str:
        return "".join(
            chance.choice(fragments) + chance.choice(separators) for _ in range(length)
        ).strip()

    rows = [
        (chance.choice(["en", "de", "und", None]), random_text(30)) for _ in range(150)
    ]
    rows += [
        ("en", None),
        ("en", ""),
        ("xx", " .. "),
        ("en", random_text(3000)),
        *[("fr", "un deux")] * 9,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, SCHEMA), "word", "count", "block"
    )
    phrases_df = collocations.mine(
        docs, 9, contained_percent=percent, sharding=sharding
    )
    expected = reference_collocations(rows, 9, percent)
    assert collect_sorted_rows(phrases_df) == expected
    assert {len(phrase.split(" ")) for _, phrase, *_ in expected} == {2, 3, 4, 5}

    ranked = defaultdict(list)
    for lang, *row in sorted(
        expected, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranked[lang].append((lang, len(ranked[lang]) + 1, *row))
    expected_top = sort_rows(row for rows in ranked.values() for row in rows[:20])
    assert collect_sorted_rows(collocations.strongest(phrases_df, 20)) == expected_top


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 3 * 10**11 + 1
    total_words = 2 * 10**13 + 7
    left = 10**12 + 3
    right = 9 * 10**11 + 11
    counts_df = spark.createDataFrame(
        [(freq, total_words, left, right)], "a long, n long, l long, r long"
    )
    assert counts_df.selectExpr(collocations.SCORE_EXPR).first()[
        0
    ] == 1000 * freq * total_words // (left * right)


@pytest.mark.parametrize("rows", [[], [("en", "too rare"), (None, None)]])
def test_corpus_without_frequent_words_yields_no_phrases(spark, rows):
    phrases_df = collocations.mine(documents(spark, rows, SCHEMA))
    assert collocations.strongest(phrases_df, 5).collect() == []
