"""Test the Jaccard similarity join and MinHash against brute-force pairwise comparison."""

from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    brute_force_clusters,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    random_words,
    shingle_set,
    with_conflicting_columns,
)
from tillflow.llm import jaccard, linking, minhash
from tillflow.llm.words import mix64, shingle_sets

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "",
    "One two",
    "one\tTWO ",
    "É",
    "é",
    "a\xa0b",
    "a b",
    "x " * 9,
    "x " * 6,
]


def generate_near_duplicates(chance) -> list[str]:
    """Generate variants and edit chains near the similarity threshold, across many size bands."""
    texts, shared_prefix = [], random_words(chance, 60)
    for length in (5, 8, 9, 13, 20, 33, 50, 80, 130, 200, 400, 3000):
        original = chained = random_words(chance, length)
        for _ in range(8):
            chained = apply_random_edits(chance, chained, max(1, length // 50))
            texts += [
                chained,
                apply_random_edits(
                    chance, original, chance.randint(0, 1 + length // 25)
                ),
            ]
        texts += [
            original[: length * percent // 100] for percent in (100, 83, 81, 79, 65)
        ]
    texts += [
        shared_prefix + random_words(chance, chance.randrange(3, 25)) for _ in range(60)
    ]
    chance.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_hashed_shingles_preserve_set_sizes_and_intersections(chance):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 17 + " b",
        "a" * 16 + " b",
        *generate_near_duplicates(chance)[:40],
    ]
    hashes, offsets = shingle_sets(pa.array(texts)[1:])
    hashed = [
        set(hashes[start:stop].tolist()) for start, stop in zip(offsets, offsets[1:])
    ]
    exact = [shingle_set(text) for text in texts[1:]]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (60, 1)])
def test_jaccard_clusters_match_brute_force(spark, chance, percent, width):
    texts = dict(enumerate(EDGE_CASE_TEXTS + generate_near_duplicates(chance)))
    docs = with_conflicting_columns(documents(spark, texts.items()), "n_shingles")
    clusters = brute_force_clusters(texts, percent, width)
    assert len(set(clusters.values())) < len(texts) - 100
    assert collect_sorted_rows(jaccard.similarity_classes(docs, percent, width)) == [
        (doc_id, len(shingle_set(text, width)), clusters[doc_id])
        for doc_id, text in texts.items()
    ]


def test_similarity_join_returns_all_pairs_and_link_counts(spark, chance, monkeypatch):
    monkeypatch.setattr(linking, "_LIST_BLOCK", 4)
    texts = dict(
        enumerate(EDGE_CASE_TEXTS + generate_near_duplicates(chance) + ["One two"] * 3)
    )
    docs = with_conflicting_columns(
        documents(spark, texts.items()), "n_links", "digest"
    )
    joined = jaccard.similarity_join(docs)
    clusters = brute_force_clusters(texts)

    sets = {
        doc_id: shingle_set(text) for doc_id, text in texts.items() if shingle_set(text)
    }
    digests = {doc_id: sha256(texts[doc_id].encode()).digest() for doc_id in sets}
    counts, pairs = dict.fromkeys(texts, 0), set()
    for a, b in combinations(sets, 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if 100 * intersection_size >= 80 * union_size:
            counts[a], counts[b] = counts[a] + 1, counts[b] + 1
            if texts[a] != texts[b]:
                pairs.add(
                    (*sorted((digests[a], digests[b])), intersection_size, union_size)
                )
    assert len(pairs) > 300
    assert sorted(joined.pairs.collect()) == sorted(pairs)
    assert collect_sorted_rows(
        joined.members.select("doc_id", "component_id", "n_links")
    ) == [(doc_id, clusters[doc_id], counts[doc_id]) for doc_id in texts]


def test_similarity_join_handles_duplicate_rows_and_empty_input(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "A B"), (2, ""), (2, "")]
    members = jaccard.similarity_join(documents(spark, rows)).members
    assert members.count() == len(rows) and collect_by_doc_id(members, "n_links") == {
        1: 2,
        None: 2,
        2: 0,
    }
    assert [df.collect() for df in jaccard.similarity_join(documents(spark, []))] == [
        [],
        [],
    ]


def test_threshold_is_inclusive_at_every_set_size(spark):
    # Each pair has a Jaccard similarity of exactly 0.8, either as a subset or as a partial overlap.
    texts = []
    for scale in range(1, 60):
        for case, (stop, start) in enumerate(
            ((10 * scale, 2 * scale), (9 * scale, scale))
        ):
            words = [f"{case}-{scale}-{i}" for i in range(10 * scale)]
            texts += [" ".join(words[:stop]), " ".join(words[start:])]
    clusters = collect_by_doc_id(
        jaccard.similarity_classes(documents(spark, texts), width=1), "component_id"
    )
    assert clusters == {doc_id: doc_id - doc_id % 2 for doc_id in range(len(texts))}


def test_large_near_duplicate_cluster_needs_linear_comparisons(
    spark, chance, monkeypatch
):
    original = random_words(chance, 200)
    pair_counts = []
    real_verify = linking.verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return real_verify(pairs, *args)

    monkeypatch.setattr(linking, "verified", count_and_verify)
    texts = [" ".join(apply_random_edits(chance, original, 2)) for _ in range(600)]
    result = jaccard.similarity_classes(documents(spark, texts))
    assert set(collect_by_doc_id(result, "component_id").values()) == {0}
    assert sum(pair_counts) < 2 * len(texts)


def test_mutually_dissimilar_variants_are_compared_only_with_original(
    spark, chance, monkeypatch
):
    original = random_words(chance, 64)
    pair_counts = []
    real_verify = linking.verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return real_verify(pairs, *args)

    monkeypatch.setattr(linking, "verified", count_and_verify)
    # Each variant is 88% similar to the original, which comes last, and 79% to any other variant.
    texts = [original + [f"own{n}-{i}" for i in range(8)] for n in range(300)] + [
        original
    ]
    result = minhash.near_copies(documents(spark, [" ".join(words) for words in texts]))
    assert set(collect_by_doc_id(result, "component_id").values()) == {0}
    assert pair_counts == [300]


def test_tiling_splits_skewed_key_and_joins_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(linking, "_LIST_BLOCK", 50)
    entries = spark.range(1004).selectExpr(
        "if(id < 1000, 7, 8) AS key", "id AS set_id", "id % 5 > 1 AS probing"
    )
    tiled = linking._assign_tiles(entries)
    postings = tiled.filter("NOT probing").selectExpr("key", "tile", "set_id AS other")
    pairs = tiled.filter("probing").join(postings, ["key", "tile"])
    assert (
        pairs.count()
        == pairs.select("set_id", "other").distinct().count()
        == 600 * 400 + 2 * 2
    )
    pairs_per_tile = [
        row["count"] for row in pairs.groupBy("key", "tile").count().collect()
    ]
    assert len(pairs_per_tile) == 12 * 8 + 1 and max(pairs_per_tile) < 2 * 50 * 50


def test_large_cluster_isolation_is_materialized_once(spark):
    entries = spark.range(43).selectExpr(
        "7L AS key",
        "id AS set_id",
        "id > 40 AS probing",
        "if(id IN (40, 42), id, 0) AS label",
    )
    isolated = linking._isolate_large_clusters(entries)
    assert "Join" not in isolated._jdf.queryExecution().optimizedPlan().toString()
    unchanged, rekeyed = (
        isolated.filter(f"key {op} 7").select("set_id") for op in ("=", "<>")
    )
    assert collect_sorted_rows(unchanged) == [(40,), (41,), (42,)]
    assert collect_sorted_rows(rekeyed) == [(n,) for n in (*range(40), 42)]


@pytest.mark.parametrize("operator", [jaccard.similarity_classes, minhash.near_copies])
def test_finds_sparse_matches_among_texts_just_below_threshold(
    spark, chance, monkeypatch, operator
):
    monkeypatch.setattr(linking, "_LIST_BLOCK", 16)
    monkeypatch.setattr(linking, "_LARGE_CLASS", 3)
    prefix = random_words(chance, 200)
    suffixes = [random_words(chance, 28) for _ in range(120)]
    texts = [prefix + suffix for suffix in suffixes]
    # Some suffixes have many variants, and a few texts combine halves of two different suffixes.
    texts += [
        prefix + suffix + random_words(chance, 1)
        for suffix in suffixes[:12]
        for _ in range(8)
    ]
    texts += [prefix + suffixes[i][:14] + suffixes[i + 5][14:] for i in range(0, 40, 4)]
    chance.shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts)))
    clusters = brute_force_clusters(texts)
    assert len(set(clusters.values())) == 110
    assert (
        collect_by_doc_id(operator(documents(spark, texts.items())), "component_id")
        == clusters
    )


def test_unmatched_texts_join_large_cluster_without_comparing_all_members(
    spark, chance, monkeypatch
):
    words = random_words(chance, 124)
    pair_counts = []
    real_verify = linking.verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return real_verify(pairs, *args)

    monkeypatch.setattr(linking, "verified", count_and_verify)
    # The last 50 texts do not match the anchor directly, but do match the 100 texts linked to it.
    starts = [0] + [8] * 100 + [16] * 50
    texts = [
        " ".join([*words[start : start + 104], f"own{n}"])
        for n, start in enumerate(starts)
    ]
    texts = linking.with_sketches(
        documents(spark, texts, "set_id long, text string"), 5
    )
    postings = texts.selectExpr("1L AS key", "set_id")
    probes = postings.filter("set_id > 0").selectExpr("*", "0L AS anchor")
    assert collect_sorted_rows(linking.link(probes, postings, texts, 80, 5)) == [
        (n, 0) for n in range(1, 151)
    ]
    assert pair_counts == [150, 50]


def test_find_duplicate_ids_returns_ids_with_only_duplicate_texts(spark):
    rows = [
        (1, "a b"),
        (2, "A B"),
        (2, "A B"),
        (3, "a b"),
        (3, "own"),
        (None, "a b"),
        (4, None),
    ]
    assert collect_sorted_rows(jaccard.find_duplicate_ids(documents(spark, rows))) == [
        (2,)
    ]


def test_deduplicate_keeps_one_row_per_cluster_with_null_or_repeated_ids(spark, chance):
    words = random_words(chance, 60_000)
    text = " ".join(words)
    variant = " ".join(apply_random_edits(chance, words, 50))
    rows = [
        (None, text),
        (5, variant),
        (5, variant),
        (7, text),
        (5, "other"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (8, ""), (9, None)]))
    deduped = jaccard.deduplicate_clusters(docs)
    assert_conflicting_columns_preserved(deduped)
    assert set(deduped.select("doc_id", "text").collect()) == {
        *((5, variant), (5, "other"), (None, "alone"), (8, ""), (9, None))
    }
    assert deduped.count() == 5


@pytest.mark.parametrize("operator", [jaccard.similarity_classes, minhash.near_copies])
def test_empty_input_produces_no_clusters(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_signatures_estimate_jaccard_similarity(spark, chance):
    hasher = minhash.MinHash()
    original = random_words(chance, 400)
    texts = [
        " ".join(apply_random_edits(chance, original, edits))
        for edits in range(0, 200, 4)
    ]
    signatures = hasher.signatures(pa.array(texts)).to_pylist()
    rows = [
        (doc_id, signatures[0], signature)
        for doc_id, signature in enumerate(signatures)
    ]
    pairs = documents(spark, rows, "doc_id long, a binary, b binary")
    estimates = collect_by_doc_id(
        pairs.selectExpr("doc_id", f"{hasher.likeness('a', 'b')} AS near"), "near"
    )
    sets = [shingle_set(text) for text in texts]
    errors = [
        estimates[n] - len(sets[0] & s) / len(sets[0] | s) for n, s in enumerate(sets)
    ]
    assert np.abs(errors).max() < 0.15 and np.abs(errors).mean() < 0.06


def test_signatures_hold_minimum_hash_per_permutation(chance):
    texts = [" ".join(random_words(chance, size)) for size in (1, 5, 0, 80)]
    hasher = minhash.MinHash(16)
    hashes, offsets = shingle_sets(pa.array(texts))
    seeds = mix64(
        mix64(np.ones(1, np.uint64)) + np.arange(16, dtype=np.uint64)
    ).tolist()
    for signature, doc_hashes in zip(
        hasher.signatures(pa.array(texts)), np.split(hashes, offsets[1:-1])
    ):
        high_bits = [value >> 32 for value in doc_hashes.tolist()]
        permuted = (
            [(h * (seed | 1) + (seed >> 32)) % 2**32 for h in high_bits]
            for seed in seeds
        )
        minima = (min(values, default=-1) % 2**16 for values in permuted)
        assert signature.as_py() == b"".join(value.to_bytes(2) for value in minima)


def test_fingerprint_depends_only_on_full_shingle_set(spark, chance):
    long_text = " ".join(random_words(chance, 200_000))
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, long_text[: len(long_text) // 2]]
    docs = with_conflicting_columns(documents(spark, texts), "fingerprint")
    result = minhash.with_fingerprints(docs)
    assert_conflicting_columns_preserved(result)
    fingerprints = collect_by_doc_id(result, "fingerprint")
    sets = [shingle_set(text) for text in texts]
    assert all(
        (fingerprints[a] == fingerprints[b]) == (sets[a] == sets[b])
        for a in fingerprints
        for b in fingerprints
    )


def test_minhash_lsh_clusters_match_brute_force(spark, chance):
    texts = dict(enumerate(EDGE_CASE_TEXTS + generate_near_duplicates(chance)))
    result = minhash.near_copies(documents(spark, [*texts.items(), (0, None)]))
    assert result.count() == len(texts) + 1
    assert collect_by_doc_id(result, "component_id") == brute_force_clusters(texts)
