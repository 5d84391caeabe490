"""Test the prefix trie against an in-memory reference. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, with_conflicting_columns
from tillflow.llm import prefix_trie
from tillflow.llm.count_min import CountMin
from tillflow.llm.queries import TABLES


def make_turns_df(spark, conversations: dict[int, list[tuple]], step: int = 1):
    rows = [
        (conv_id, step * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    return documents(spark, rows, TABLES["conversations"])


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    nodes = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        branches = defaultdict(list)
        for conv_id in conv_ids:
            branches[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        terminal_ids = branches.pop((), [])
        children = [
            visit(ids, depth + 1, conv_ids[0], turn[1])
            for (turn,), ids in branches.items()
        ]
        leaf_count = sum(count for count, _ in children) or 1
        saved_bytes = (len(conv_ids) - 1) * len(text.encode()) + sum(
            size for _, size in children
        )
        digest = sha256(",".join(map(str, terminal_ids)).encode()).hexdigest()
        counts = (
            len(conv_ids),
            len(children),
            leaf_count,
            saved_bytes,
            len(terminal_ids),
        )
        nodes.append((conv_ids[0], depth, parent, *counts, digest))
        return leaf_count, saved_bytes

    if conversations:
        visit(sorted(conversations), 0, None, "")
    return sort_rows(nodes)


def collect_trie_nodes(trie: prefix_trie.Trie) -> list[tuple]:
    return collect_sorted_rows(trie.with_end_digests().drop("turn_digest"))


@pytest.mark.parametrize(("max_bytes", "proved"), [(2**20, 0.99), (2**13, 0.3), (1, 0)])
def test_count_min_estimate_of_one_guarantees_unique_key(spark, max_bytes, proved):
    keys = spark.range(0, 60_000, 1, 3).selectExpr(
        "if(id < 30000, id, 30000 + id % 500) AS key"
    )
    sketch = CountMin.of(keys.union(spark.range(100)), "key", max_bytes)
    estimates = sketch.estimates(np.arange(30_500))
    assert sketch.full.nbytes <= max_bytes
    assert set(estimates[:100]) == set(estimates[30_000:]) == {2}
    assert (estimates[100:30_000] == 1).mean() >= proved


@pytest.mark.parametrize(
    ("sketch_bytes", "spared"), [(2**20, 0.97), (500, 0.3), (1, 0)]
)
def test_sketch_size_affects_pruning_but_not_results(
    spark, chance, sketch_bytes, spared
):
    def random_turn(num_lengths: int) -> tuple:
        return chance.choice(["user", "assistant"]), "é" * chance.randrange(num_lengths)

    conversations = {
        conv_id: [
            random_turn(2 if index < 4 else 50) for index in range(chance.randrange(9))
        ]
        for conv_id in chance.sample(range(-(10**6), 10**6), 400)
    }
    ids = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    # Turns spaced this far apart are numbered and hashed in different tasks.
    trie = prefix_trie.build(
        make_turns_df(spark, conversations, step=3000), ids, sketch_bytes
    )
    expected = reference_trie(conversations)
    assert collect_trie_nodes(trie) == expected
    assert trie.tails.count() >= spared * sum(node[3] == 1 for node in expected)
    assert "Exchange" not in trie.tails._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows(spark):
    long_text = "é" * 500_000
    rows = [
        (1, None, None, "a"),
        (1, -5, "user", None),
        (2, 0, "", "a"),
        (2, 9, "user", ""),
    ]
    rows += [
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (None, 0, "ab", "c"),
        (6, 1, "user", long_text),
    ]
    rows += [(5, 0, "user", long_text)] * 2 + [(7, 0, "x", "1"), (7, 1, "x", "2")]
    rows += [(8, 0, "x", "2"), (8, 1, "x", "1")]
    turns = with_conflicting_columns(
        documents(spark, rows, TABLES["conversations"]), "depth"
    )
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role or "", text or ""))
    del conversations[None]

    trie = prefix_trie.build(turns)
    assert collect_trie_nodes(trie) == reference_trie(conversations)
    node_turns = collect_sorted_rows(
        trie.with_turns(turns).select("conv_id", "depth", "role", "text")
    )
    assert node_turns == [
        (conv_id, depth, *[(None, None), *conversations[conv_id]][depth])
        for conv_id, depth, *_ in reference_trie(conversations)
    ]


def test_tied_turn_numbers_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    nodes = prefix_trie.build(documents(spark, rows, TABLES["conversations"])).nodes()
    assert collect_sorted_rows(nodes.select("depth", "n_convs")) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


@pytest.mark.parametrize("conversations", [{}, {4: [("user", "hi"), ("user", "hi")]}])
def test_handles_empty_input_and_single_conversation(spark, conversations):
    assert collect_trie_nodes(
        prefix_trie.build(make_turns_df(spark, conversations))
    ) == reference_trie(conversations)
