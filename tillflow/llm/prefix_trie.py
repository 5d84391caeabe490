"""Conversation prefix trie: finds shared prefixes and the savings from training on each only once.

Each conversation prefix is hashed, and the digests are counted in a count-min sketch. An estimate
of one proves that the prefix, and therefore every extension of it, is unique. The rest of that
conversation is a chain whose nodes can be computed without a shuffle. Only potentially shared
prefixes are shuffled and grouped exactly. Texts are never shuffled.

The trie is never traversed. Each node is owned by its member with the smallest id, and a
conversation's fork is the depth of its last node owned by a smaller id. Subtree totals are then
sums over the members of the subtree's root. A member contributes a child if it continues and has
already forked, a leaf if it ends in a leaf it owns, and its duplicated bytes down to its fork.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.llm.count_min import CountMin
from tillflow.llm.runtime import checkpoint
from tillflow.operators.joins import lookup_join
from tillflow.operators.running import with_running_aggregates
from tillflow.session import release

SKETCH_BYTES = 64 * 2**20

_ROLE = "coalesce(role, '')"
_TEXT = "coalesce(text, '')"
_TURN_DIGEST = (
    f"unhex(left(sha2(concat(octet_length({_ROLE}), ' ', {_ROLE}, {_TEXT}), 256), 32))"
)

# Buckets of 4,096 consecutive turns bound the work per task, regardless of conversation length.
_TURN_BUCKET = f"coalesce(shiftright(turn, 12), {-(2**62)})"

# A prefix digest sums 128 bits per turn across four lanes, so it can also be computed per bucket.
_LANES = [f"lane{number}" for number in range(4)]

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS, "turn_digest")


class Trie(NamedTuple):
    """Trie nodes, split into exactly ``grouped`` nodes and ``tails`` the sketch proved unique.

    A node is keyed by ``conv_id`` (its smallest member) and ``depth``; its parent is
    ``parent_conv_id`` at the previous depth. It has ``n_convs`` members, of which ``n_ends`` end
    there, ``n_children`` children, and ``n_leaves`` leaves in its subtree. ``saved_tokens`` is
    the number of text bytes in that subtree duplicated by all but one member of each node.

    ``endings`` lists each ``member`` that ends at a grouped node. A tail node's only member is its
    own ``conv_id``.
    """

    grouped: DataFrame
    tails: DataFrame
    endings: DataFrame

    def nodes(self) -> DataFrame:
        return self.grouped.union(self.tails)

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return nodes with their last turn's ``role`` and ``text``. Shared turns appear once."""
        hashed_turns = turns.selectExpr(
            "conv_id",
            f"{_TURN_DIGEST} AS turn_digest",
            f"{_ROLE} AS role",
            f"{_TEXT} AS text",
        )
        join_keys = ["conv_id", "turn_digest"]
        return lookup_join(
            self.nodes(), hashed_turns.dropDuplicates(join_keys), *join_keys, how="left"
        )

    def with_end_digests(self) -> DataFrame:
        """Return nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids ending there.

        SHA-256 cannot be parallelized. Ids are sorted and concatenated in bounded blocks across
        tasks, then a single task streams each node's blocks through the hash without buffering.
        """
        node_keys = ["conv_id", "depth"]
        digests = (
            self.endings.groupBy(
                *node_keys, *to_columns("shiftright(member, 16) AS block")
            )
            .agg(*to_columns("array_sort(collect_list(member)) AS ids"))
            .repartition(*node_keys)
            .sortWithinPartitions(*node_keys, "block")
            .selectExpr(*node_keys, "array_join(CAST(ids AS array<string>), ',')")
            .mapInArrow(_stream_digests, "conv_id long, depth long, ends_sha256 string")
        )
        tail_digest_expr = (
            "sha2(if(n_ends = 1, string(conv_id), ''), 256) AS ends_sha256"
        )
        grouped = self.grouped.join(digests, node_keys, "left")
        return grouped.fillna(hashlib.sha256().hexdigest(), "ends_sha256").union(
            self.tails.selectExpr("*", tail_digest_expr)
        )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_blocks(blocks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(blocks)[2].encode())
        for *_, ids in blocks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    nodes = (
        (*node_key, hash_blocks(blocks))
        for node_key, blocks in groupby(rows, lambda row: row[:2])
    )
    for chunk in batched(nodes, 10_000):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), ["conv_id", "depth", "ends_sha256"]
        )


def _build_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation and ``depth``, from 0 to the conversation's ``length``.

    Each row has the ``prefix`` digest, the sketch keys ``key`` and ``parent_key``, and the
    cumulative text bytes excluding (``before``) and including (``through``) its last turn.
    """
    hashed_turns = checkpoint(
        turns.filter("conv_id IS NOT NULL").selectExpr(
            "CAST(conv_id AS long) AS conv_id",
            "CAST(turn AS long) AS turn",
            f"{_TURN_DIGEST} AS turn_digest",
            f"octet_length({_TEXT}) AS size",
        )
    )
    numbered_turns = with_running_aggregates(
        hashed_turns,
        ["conv_id"],
        _TURN_BUCKET,
        "turn, turn_digest",
        sums={"depth": "1", "through": "size"},
        totals={"length": "1"},
    )
    term_expr = "sha2(concat(hex(turn_digest), depth), 256) AS term"
    terms = numbered_turns.selectExpr("*", term_expr).selectExpr(
        "*",
        *(
            f"bigint(conv(substring(term, {8 * index + 1}, 8), 16, 10)) AS own_{lane}"
            for index, lane in enumerate(_LANES)
        ),
    )
    lane_sums = {lane: f"own_{lane}" for lane in _LANES}
    prefix_sums = with_running_aggregates(
        terms, ["conv_id"], _TURN_BUCKET, "depth", sums=lane_sums
    ).selectExpr(
        *("conv_id", "depth", "length", "through - size AS before", "through", *_LANES),
        "turn_digest",
        f"xxhash64({', '.join(f'{lane} - own_{lane}' for lane in _LANES)}) AS parent_key",
    )

    turn_counts = hashed_turns.selectExpr("conv_id", "1 AS turns")
    if conversations is not None:
        turn_counts = turn_counts.union(
            conversations.filter("conv_id IS NOT NULL").selectExpr("conv_id", "0")
        )
    roots = turn_counts.groupBy("conv_id").agg(*to_columns("sum(turns) AS length"))
    zero_exprs = (f"0L AS {name}" for name in ("depth", "before", "through", *_LANES))
    lanes = ", ".join(_LANES)
    prefixes = checkpoint(
        prefix_sums.unionByName(
            roots.selectExpr("*", *zero_exprs), allowMissingColumns=True
        )
        .selectExpr(
            "*",
            f"unhex(left(sha2(concat_ws(' ', {lanes}), 256), 32)) AS prefix",
            f"xxhash64({lanes}) AS key",
        )
        .drop(*_LANES)
    )
    release(hashed_turns)
    return prefixes


def _find_branch_points(candidates: DataFrame) -> DataFrame:
    """Find each conversation's last node owned by a smaller id, and whether it owns a leaf."""
    shared_prefixes = (
        candidates.groupBy("prefix")
        .agg(
            *to_columns(
                "count(*) AS members", "min(conv_id) AS owner", "max(length) AS longest"
            )
        )
        .filter("members > 1")
    )
    if_not_owner = "if(conv_id > owner, {}, NULL)".format
    return (
        lookup_join(candidates, shared_prefixes, "prefix")
        .groupBy("conv_id")
        .agg(
            *to_columns(
                f"max({if_not_owner('depth')}) AS fork_depth",
                f"max({if_not_owner('through')}) AS fork_through",
                # Owner ids never decrease with depth, since a node's members are a subset of its parent's.
                f"max({if_not_owner('owner')}) AS fork_owner",
                "min(depth < length OR conv_id = owner AND longest = depth) AS has_leaf",
            )
        )
    )


def _compute_node_contributions(members: DataFrame) -> DataFrame:
    """Compute each member's contribution to its node. A sole member's row is the complete node."""
    return members.selectExpr(
        "*",
        "if(depth = 0, NULL, if(fork_depth = depth - 1, fork_owner, conv_id)) AS parent_conv_id",
        "1L AS n_convs",
        "bigint(depth < length AND coalesce(fork_depth, 0) <= depth) AS n_children",
        "bigint(coalesce(has_leaf, true)) AS n_leaves",
        "greatest(fork_through - before, 0L) AS saved_tokens",
        "bigint(depth = length) AS n_ends",
    )


def build(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    sketch_bytes: int = SKETCH_BYTES,
) -> Trie:
    """Build the trie of ``turns`` (conv_id, turn, role, text). The root has depth 0 and no text.

    ``conversations`` may supply additional ids; those without turns end at the root.
    ``sketch_bytes`` caps the data collected or broadcast. It controls how many prefixes skip exact
    grouping and never affects the resulting nodes. Prefixes are compared by 128-bit digest.

    Turns are ordered by number, nulls first, with ties broken by digest. A null role or text is
    treated as empty, and texts may be any length. Duplicate rows count as separate turns. Rows with
    a null conv_id are dropped, other columns are ignored, and empty input produces no nodes.
    """
    prefixes = _build_prefixes(turns, conversations)
    is_unique = CountMin.of(prefixes, "key", sketch_bytes).proves_alone(prefixes)
    flagged = prefixes.withColumn("in_tail", is_unique("parent_key"))
    tail_prefixes = flagged.filter("in_tail").selectExpr(
        "*",
        "-1L AS fork_depth",
        "0L AS fork_through",
        "conv_id AS fork_owner",
        "true AS has_leaf",
    )
    # The first node of a tail is also known to be unique, but its parent must still be resolved.
    remaining = checkpoint(
        flagged.filter("NOT in_tail").withColumn("alone", is_unique("key"))
    )
    members = _compute_node_contributions(
        lookup_join(
            remaining,
            _find_branch_points(remaining.filter("NOT alone")),
            "conv_id",
            how="left",
        )
    )
    members = checkpoint(members.select("prefix", "alone", *_NODE_COLUMNS))
    release(remaining)

    candidates = members.filter("NOT alone")
    grouped = checkpoint(
        candidates.groupBy("prefix", "depth", "turn_digest").agg(
            *to_columns(
                "min(conv_id) AS conv_id",
                "min_by(parent_conv_id, conv_id) AS parent_conv_id",
            ),
            *to_columns(*(f"sum({column}) AS {column}" for column in _COUNT_COLUMNS)),
        )
    )
    endings = candidates.filter("n_ends = 1").selectExpr("prefix", "conv_id AS member")
    return Trie(
        grouped.select(*_NODE_COLUMNS),
        _compute_node_contributions(tail_prefixes)
        .select(*_NODE_COLUMNS)
        .union(members.filter("alone").select(*_NODE_COLUMNS)),
        lookup_join(endings, grouped, "prefix").select("conv_id", "depth", "member"),
    )
