"""Item co-occurrence within groups: pair generation, shared group counts and neighbour counts.

Inputs must be unique on ``grp`` and ``item``. No task holds or expands more than a fixed-size
slice of any one group.
"""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import first_per_key, top_n_per_key
from tillflow.session import materialize, get_shuffle_partitions

# Approximate number of group members per block.
BLOCK_SIZE = 256

# Where possible, groups above this size are probed for candidate pairs instead of being expanded.
LARGE_GROUP_SIZE = 1000


def with_group_size(members: DataFrame) -> DataFrame:
    """Add each group's ``size`` and drop single-member groups."""
    sizes = (
        members.groupBy("grp").agg(*to_columns("count(*) AS size")).filter("size > 1")
    )
    return lookup_join(members, sizes, "grp")


def _block_count_expr(block: int) -> str:
    return f"CAST(ceil(size / {block:d}) AS int)"


def generate_pairs(members: DataFrame, block: int = BLOCK_SIZE) -> DataFrame:
    """Generate all pairs ``a`` < ``b`` in each ``grp``. ``members`` must have the group ``size``.

    Each group is split into blocks, and each pair of blocks forms a tile that any task can process.
    """
    num_blocks = _block_count_expr(block)
    replicated = members.selectExpr(
        "grp",
        "item",
        f"pmod(hash(item), {num_blocks}) AS own",
        f"explode(sequence(0, {num_blocks} - 1)) AS other",
    ).selectExpr(
        "grp", "item", "own", "least(own, other) AS low", "greatest(own, other) AS high"
    )
    # Fix the partition count: AQE would coalesce by input size, but the output here is large.
    tiles = (
        replicated.repartition(
            get_shuffle_partitions(members.sparkSession), "grp", "low", "high"
        )
        .groupBy("grp", "low", "high")
        .agg(
            *to_columns(
                "collect_list(if(own = low, item, NULL)) AS lows",
                "collect_list(if(own = high, item, NULL)) AS highs",
            )
        )
    )
    return (
        tiles.selectExpr("grp", "low < high AS apart", "highs", "explode(lows) AS x")
        .selectExpr("grp", "apart", "x", "explode(highs) AS y")
        .filter("apart OR x < y")
        .selectExpr("grp", "least(x, y) AS a", "greatest(x, y) AS b")
    )


def count_shared_groups(
    members: DataFrame, min_shared: int, large_group_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Return pairs ``a`` < ``b`` whose exact ``shared`` group count is at least ``min_shared``.

    Items in fewer groups are pruned first. A qualifying pair must also co-occur outside the
    ``min_shared - 1`` largest groups of either item, so where those are large they are not
    expanded, only probed for the candidate pairs from the other groups. Items are mapped to integer
    IDs, which are cheaper to pair and shuffle than their names.
    """
    frequent_items = members.groupBy("item").count().filter(f"count >= {min_shared:d}")
    item_ids = materialize(
        frequent_items.selectExpr(
            "item AS name", "monotonically_increasing_id() AS item"
        )
    )
    encoded = lookup_join(
        members.withColumnRenamed("item", "name"), item_ids, "name"
    ).drop("name")
    with_sizes = materialize(with_group_size(encoded))
    large_groups = with_sizes.filter(f"size > {large_group_size:d}")
    if large_groups.isEmpty():
        counts = _count_pairs(with_sizes)
    else:
        skipped = top_n_per_key(
            large_groups, ["item"], "size DESC, grp", min_shared - 1
        ).select("grp", "item")
        remaining = with_group_size(
            with_sizes.drop("size").join(skipped, ["grp", "item"], "left_anti")
        )
        counts = _add_skipped_group_counts(
            materialize(_count_pairs(remaining)), skipped, large_groups
        )
    frequent_pairs = counts.filter(f"shared >= {min_shared:d}")
    decoded = lookup_join(
        lookup_join(frequent_pairs, item_ids.toDF("x", "a"), "a"),
        item_ids.toDF("y", "b"),
        "b",
    )
    return decoded.selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "shared")


def _count_pairs(members: DataFrame) -> DataFrame:
    return (
        generate_pairs(members).groupBy("a", "b").agg(*to_columns("count(*) AS shared"))
    )


def _add_skipped_group_counts(
    counts: DataFrame, skipped: DataFrame, large_groups: DataFrame
) -> DataFrame:
    directed_pairs = counts.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (item, partner)"
    )
    skipped_counts = (
        lookup_join(directed_pairs, skipped, "item")
        .join(
            large_groups.selectExpr("grp", "item AS partner"),
            ["grp", "partner"],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg(*to_columns("count(DISTINCT grp) AS shared"))
    )
    return (
        counts.unionByName(skipped_counts)
        .groupBy("a", "b")
        .agg(*to_columns("sum(shared) AS shared"))
    )


def count_neighbours(
    members: DataFrame,
    block: int = BLOCK_SIZE,
    large_group_size: int = LARGE_GROUP_SIZE,
) -> DataFrame:
    """Count the other items that share a group with each ``item``, without generating pairs.

    ``members`` must have the group ``size``, and items must be small non-negative integers. Each
    group is encoded as a sparse bitmap, and an item's neighbours are the union of its groups'
    bitmaps. If its largest group exceeds ``large_group_size``, that group contributes its size
    directly and its bitmap is only used to mask the union of the others.
    """
    bitmaps = members.groupBy("grp", "size", *to_columns("item DIV 64 AS word")).agg(
        *to_columns("bit_or(shiftleft(1L, CAST(item % 64 AS int))) AS bits")
    )
    largest_groups = first_per_key(
        members.filter(f"size > {large_group_size:d}"), ["item"], ["-size"]
    )
    salted_members = members.join(
        largest_groups, ["grp", "item"], "left_anti"
    ).selectExpr(
        "grp", "item", f"pmod(hash(item), {_block_count_expr(block)}) AS block"
    )
    replicated_bitmaps = bitmaps.selectExpr(
        "*", f"explode(sequence(0, {_block_count_expr(block)} - 1)) AS block"
    )
    neighbour_bitmaps = (
        salted_members.repartition(
            get_shuffle_partitions(members.sparkSession), "grp", "block"
        )
        .join(replicated_bitmaps, ["grp", "block"])
        .groupBy("item", "word")
        .agg(*to_columns("bit_or(bits) AS bits"))
    )
    masks = bitmaps.filter(f"size > {large_group_size:d}").selectExpr(
        "grp", "word", "bits AS mask"
    )
    with_largest = lookup_join(neighbour_bitmaps, largest_groups, "item", how="left")
    with_masks = lookup_join(with_largest, masks, "grp", "word", how="left")
    counts_outside_largest = with_masks.selectExpr(
        "item", "bit_count(bits & ~coalesce(mask, 0)) AS size"
    )
    partial_counts = counts_outside_largest.union(largest_groups.select("item", "size"))
    return partial_counts.groupBy("item").agg(
        *to_columns("sum(size) - 1 AS neighbours")
    )
