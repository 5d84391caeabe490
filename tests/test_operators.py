"""Test distributed operators against plain Python on random data with skewed keys and ties."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.rows import make_df
from tillflow.operators import pairs
from tillflow.operators.asof import join_as_of
from tillflow.operators.components import connected_components
from tillflow.operators.intervals import AnyInterval, Interval, count_in_intervals
from tillflow.operators.joins import lookup_join
from tillflow.operators.pagerank import cooccurrence_pagerank
from tillflow.operators.quantiles import exact_percentiles
from tillflow.operators.running import (
    CHUNK_COLUMN,
    with_range_chunks,
    with_row_number,
    with_running_aggregates,
)


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(scope="module")
def unmerged(spark):
    """Return a session with AQE coalescing disabled, so results span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


def table(spark, rows, **schema):
    return make_df(spark, schema, [dict(zip(schema, row)) for row in rows])


def random_skewed_key(chance):
    return chance.choice("aaabc")


def hour(offset):
    return datetime(2025, 1, 1) + timedelta(hours=offset)


def test_lookup_join_on_aggregate_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key_expr = (
        "CASE WHEN id % 10 > 1 THEN 'hot' WHEN id % 10 = 1 THEN string(id) END AS k"
    )
    df = session.range(0, 50_000, 1, 8).selectExpr(key_expr, "xxhash64(id) AS v")
    joined_df = lookup_join(df, df.groupBy("k").count(), "k", how="left")
    counts = Counter(joined_df.toArrow()["count"].to_pylist())
    assert counts == {40_000: 40_000, 1: 5_000, None: 5_000}
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_row_numbers_are_consecutive_across_partitions(unmerged, chance):
    values = [chance.randrange(40) for _ in range(500)]
    result = with_row_number(table(unmerged, zip(values), v="int"), ["-v"], "n").select(
        "n", "v"
    )
    assert collect_sorted_rows(result) == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_running_aggregates_accumulate_across_chunks(unmerged, chance):
    rows = [(random_skewed_key(chance), n, chance.randint(-9, 9)) for n in range(400)]
    chunked_df = with_range_chunks(
        table(unmerged, rows, k="string", n="int", v="int"), ["k", "n"]
    )
    assert chunked_df.filter("k = 'a'").select(CHUNK_COLUMN).distinct().count() > 2
    result = with_running_aggregates(
        chunked_df,
        ["k"],
        CHUNK_COLUMN,
        "n",
        sums={"s": "v"},
        maxima={"m": "v"},
        totals={"t": "v"},
    )
    expected = []
    for key, n, _ in rows:
        prefix = [v for k, position, v in rows if k == key and position <= n]
        expected.append(
            (n, sum(prefix), max(prefix), sum(v for k, _, v in rows if k == key))
        )
    assert collect_sorted_rows(result.select("n", "s", "m", "t")) == expected


def test_percentiles_are_exact(spark, chance):
    rows = [
        (random_skewed_key(chance), chance.randint(-50, 50) ** 5) for _ in range(700)
    ] + [("d", 0)]
    percents = {"low": 1, "middle": 50, "high": 95, "top": 100}
    result = exact_percentiles(
        table(spark, rows, k="string", v="bigint"), ["k"], "v", percents
    )
    expected = []
    for key in "abcd":
        values = sorted(v for k, v in rows if k == key)
        ranks = (
            math.ceil(len(values) * percent / 100) for percent in percents.values()
        )
        expected.append((key, len(values), *(values[rank - 1] for rank in ranks)))
    assert collect_sorted_rows(result) == expected


def test_as_of_join_matches_across_days_without_events(spark, chance):
    events = [
        (random_skewed_key(chance), hour(chance.randrange(50, 900, 25)), n)
        for n in range(60)
    ]
    probes = [
        (chance.choice("abcd"), hour(chance.randrange(0, 999, 5))) for _ in range(200)
    ]
    result = join_as_of(
        table(spark, probes, k="string", at="timestamp"),
        table(spark, events, k="string", seen="timestamp", v="int"),
        ["k"],
        "at",
        "seen",
        "v",
    )
    assert collect_sorted_rows(result) == sort_rows(
        (
            key,
            ts,
            *max(
                (e[1:] for e in events if e[0] == key and e[1] <= ts),
                default=(None, None),
            ),
        )
        for key, ts in probes
    )


def test_handles_overlapping_duplicate_and_invalid_intervals(spark, chance):
    times = [hour(chance.randrange(200)) for _ in range(300)]
    bounds = [
        (hour(chance.randrange(200)), hour(chance.randrange(90))) for _ in range(12)
    ]
    bounds += [
        bounds[0],
        (hour(5), hour(5)),
        (None, hour(9)),
        (hour(9), None),
        (None, None),
    ]
    df = table(spark, zip([*times, None]), invoice_timestamp="timestamp")
    numbered_bounds = [(n, *pair) for n, pair in enumerate(bounds)]
    intervals_df = table(
        spark,
        numbered_bounds,
        n="int",
        interval_start="timestamp",
        interval_end="timestamp",
    )

    assert [
        row[3] for row in collect_sorted_rows(count_in_intervals(intervals_df, df))
    ] == [
        sum(start <= time < end for time in times) if start and end else None
        for start, end in bounds
    ]
    covered = [
        t
        for t in times
        if any(start and end and start <= t < end for start, end in bounds)
    ]
    assert collect_sorted_rows(AnyInterval.of(intervals_df).inside(df)) == sort_rows(
        zip(covered)
    )
    assert AnyInterval.of(intervals_df).outside(df).count() == len(times) + 1 - len(
        covered
    )


def test_interval_parses_dates_and_timestamps_ignoring_time_zone():
    assert Interval.parse("2025-01-01", "2025-01-01T09:00:00+09:00") == Interval(
        datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 1, 1, 9, tzinfo=UTC)
    )
    with pytest.raises(ValueError):
        Interval.parse("tomorrow", "2025-01-01 00:00:00")


def test_connected_components_of_long_chain_and_star_graph(spark, chance):
    chain = chance.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(100, 200)),
        (300, 301),
        (400, 400),
    ]
    expected = (
        [(n, 0) for n in range(1, 100)]
        + [(n, 100) for n in range(101, 200)]
        + [(301, 300)]
    )
    assert (
        collect_sorted_rows(connected_components(table(spark, edges, a="int", b="int")))
        == expected
    )


@pytest.fixture
def groups(chance):
    """Return many small groups, several large ones, an isolated pair and a singleton."""
    sizes = [chance.randint(1, 6) for _ in range(250)] + [60, 70, 70, 80, 90, 100]
    return [chance.sample(range(130), size) for size in sizes] + [[200, 201], [202]]


def make_group_items_df(spark, groups):
    rows = [(group_id, item) for group_id, items in enumerate(groups) for item in items]
    return table(spark, rows, grp="int", item="bigint")


def count_cooccurrences(groups):
    return Counter(pair for items in groups for pair in combinations(sorted(items), 2))


def test_blocked_pair_generation_emits_each_pair_once_per_group(spark, groups):
    result = pairs.generate_pairs(
        pairs.with_group_size(make_group_items_df(spark, groups)), block=8
    )
    assert Counter(collect_sorted_rows(result.select("a", "b"))) == count_cooccurrences(
        groups
    )


@pytest.mark.parametrize("large_group", [5, 50, 1000])
def test_shared_group_counts_are_exact_for_any_large_group_threshold(
    spark, groups, large_group
):
    result = pairs.count_shared_groups(
        make_group_items_df(spark, groups), 5, large_group
    )
    expected = [
        (*pair, count)
        for pair, count in count_cooccurrences(groups).items()
        if count >= 5
    ]
    assert collect_sorted_rows(result) == sorted(expected)


@pytest.mark.parametrize("large_group", [1, 50, 1000])
def test_bitmap_neighbour_counts_are_exact(spark, groups, large_group):
    adjacency = defaultdict(set)
    for a, b in count_cooccurrences(groups):
        adjacency[a].add(b)
        adjacency[b].add(a)
    members_df = pairs.with_group_size(make_group_items_df(spark, groups))
    result = pairs.count_neighbours(members_df, 8, large_group)
    assert collect_sorted_rows(result) == sorted(
        (item, len(neighbours)) for item, neighbours in adjacency.items()
    )


def test_pagerank_matches_linear_system_solution(spark, groups):
    weights = np.zeros((203, 203))
    for (a, b), count in count_cooccurrences(groups).items():
        weights[a, b] = weights[b, a] = count
    transition_matrix = weights / np.maximum(weights.sum(axis=0), 1)
    expected = np.linalg.solve(np.eye(203) - 0.85 * transition_matrix, np.ones(203))
    actual = dict(
        collect_sorted_rows(
            cooccurrence_pagerank(
                pairs.with_group_size(make_group_items_df(spark, groups))
            )
        )
    )
    connected_items = np.flatnonzero(transition_matrix.sum(axis=0))
    assert actual == pytest.approx(
        {item: expected[item] for item in connected_items}, rel=1e-7
    )
