"""Test source mixing targets, scheduling and blocks against reference implementations."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tillflow.llm import mixing

SCHEMA = "doc_id long, source string, text string"
SOURCE_SIZES = {"B": 40, "a": 1, "b": 120, "c": 3, "é": 30, "😀": 15, None: 25}


@pytest.fixture
def rows(chance):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    rows = [
        (n, source, "w\t" * chance.randrange(60)) for n, source in enumerate(sources)
    ]
    return [*rows, (500, "b", None), (501, "empty", " "), (502, "b", "w\xa0w " * 3000)]


def size(text):
    return len((text or "").encode().split())


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    targets, capped = {}, set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        for source in sizes:
            share = remaining * weights[source] / total_weight
            targets[source] = 3 * sizes[source] if source in capped else share
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_each_source_is_sampled_to_its_capped_target(spark, rows):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += size(text)
    names = [*sorted(set(sizes) - {None}), None]
    targets = reference_source_targets(sizes, dict(zip(names, cycle((5, 2, 1)))))
    assert any(0 < targets[name] == 3 * sizes[name] for name in names)

    docs = with_conflicting_columns(documents(spark, rows, SCHEMA), "taken")
    result = mixing.plan_mix(docs, (5, 2, 1), block_words=16).taken().collect()
    sampled_words = Counter()
    assert {row.doc_id: row.size for row in result} == {
        n: size(text) for n, _, text in rows
    }
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[name] - targets[name]) <= 0.5 for name in names)

    repartitioned = mixing.plan_mix(
        docs.repartition(5), (5, 2, 1), block_words=16
    ).taken()
    assert {(r.doc_id, r.taken) for r in repartitioned.collect()} == {
        (r.doc_id, r.taken) for r in result
    }


def test_schedule_follows_van_der_corput_sequence(spark):
    blocks = [3000, 1, 0, 5500, 700]
    sources = [
        (rank, n, sum(blocks[: rank + 1]), sum(blocks)) for rank, n in enumerate(blocks)
    ]
    block_sources = [rank for rank, count in enumerate(blocks) for _ in range(count)]
    points = (int(f"{slot:014b}"[::-1], 2) for slot in range(2**14))
    expected, blocks_used = [], Counter()
    for position, source in enumerate(
        block_sources[point] for point in points if point < len(block_sources)
    ):
        expected.append((position, source, blocks_used[source]))
        blocks_used[source] += 1
        assert (
            abs(
                blocks_used[source]
                - (position + 1) * blocks[source] / len(block_sources)
            )
            < 6
        )
    schema = "source_rank int, blocks long, points_end long, all_points long"
    assert (
        collect_sorted_rows(
            mixing.build_schedule(spark.createDataFrame(sources, schema))
        )
        == expected
    )


def test_blocks_are_full_and_come_from_one_source(spark, rows):
    plan = mixing.plan_mix(
        documents(spark, rows, SCHEMA), {"b": 3, None: 1}, 0.5, block_words=32
    )
    blocks = defaultdict(list)
    for piece in plan.pieces.join(plan.documents, "row").orderBy("offset").collect():
        assert piece.offset == sum(other.words for other in blocks[piece.position])
        assert piece.first_word + piece.words <= piece.size
        blocks[piece.position].append(piece)
    assert sorted(blocks) == list(range(len(blocks)))
    assert {frozenset(p.source for p in pieces) for pieces in blocks.values()} == {
        *(frozenset(["b"]), frozenset([None]))
    }
    assert sum(sum(p.words for p in pieces) != 32 for pieces in blocks.values()) <= 2


def test_mix_documents_emits_one_full_row_per_sample(spark):
    rows = [(n, "big", "w " * 10) for n in range(18)] + [(None, "small", "v " * 10)] * 2
    docs = with_conflicting_columns(
        documents(spark, [*rows, (30, "big", None)], SCHEMA)
    )
    mixed = mixing.mix_documents(docs, {"big": 1, "small": 1}, block_words=10)
    assert mixed.columns == docs.columns
    assert_conflicting_columns_preserved(mixed)
    sources = [row.source for row in mixed.collect()]
    assert Counter(sources) == {"big": 14, "small": 6}
    assert 2 <= sources[:10].count("small") <= 4


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", "")]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    sampled = mixing.plan_mix(documents(spark, rows, SCHEMA), (1,)).taken()
    assert collect_sorted_rows(sampled.select("size", "target", "taken")) == [
        (0, 0.0, 0)
    ] * len(rows)
