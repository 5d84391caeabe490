"""Market basket analysis. A basket is the set of products on one order invoice."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.operators.joins import lookup_join, semi_join
from tillflow.operators.pagerank import cooccurrence_pagerank
from tillflow.operators.pairs import (
    count_neighbours,
    count_shared_groups,
    generate_pairs,
    with_group_size,
)
from tillflow.operators.running import with_row_number
from tillflow.plans.filters import filter_orders
from tillflow.session import (
    cached,
    run_concurrently,
    materialize,
    get_shuffle_partitions,
)

MIN_BASKET_COUNT = 5
MIN_SUPPORT = Fraction(5, 1000)
DAMPING_FACTOR = 0.85

MIN_BASKET_SIZE = 8
MIN_SIMILARITY = Fraction(4, 5)

# Columns holding the 64-bit words of the bitmap signature used to prune candidate basket pairs.
_BITMAP_COLUMNS = [f"bits{index}" for index in range(4)]


def basket_items(raw: DataFrame) -> DataFrame:
    """Return distinct order invoice (``grp``) and product (``item``) rows, materialized."""
    order_lines = filter_orders(raw, "invoice_no", "stock_code")
    return materialize(
        order_lines.selectExpr("invoice_no AS grp", "stock_code AS item").distinct()
    )


def _count_baskets(items: DataFrame) -> int:
    return items.select("grp").distinct().count()


def _with_basket_counts(pairs: DataFrame, items: DataFrame) -> DataFrame:
    item_counts = items.groupBy("item").count()
    pairs = lookup_join(pairs, item_counts.toDF("a", "baskets_a"), "a")
    return lookup_join(pairs, item_counts.toDF("b", "baskets_b"), "b")


def pair_affinity(raw: DataFrame, min_baskets: int = MIN_BASKET_COUNT) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    items = basket_items(raw)
    basket_count, pairs = run_concurrently(
        raw.sparkSession,
        lambda: _count_baskets(items),
        lambda: count_shared_groups(items, min_baskets),
    )
    return _with_basket_counts(pairs, items).selectExpr(
        "a AS code_a",
        "b AS code_b",
        "shared AS baskets_both",
        "baskets_a",
        "baskets_b",
        "shared / baskets_a AS confidence_ab",
        "shared / baskets_b AS confidence_ba",
        f"shared * {basket_count}D / (CAST(baskets_a AS double) * baskets_b) AS lift",
    )


def frequent_itemsets(
    raw: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_baskets: int = MIN_BASKET_COUNT,
) -> DataFrame:
    """Find all itemsets of two or more products that meet ``min_support`` and ``min_baskets``.

    Every subset of a frequent itemset is frequent (the Apriori property), so pairs are counted
    first, followed by the triples made of frequent pairs. Larger itemsets are mined with parallel
    FP-growth. Each basket is first pruned to the products that appear in at least three of its
    frequent triples, which holds for every member of a larger frequent itemset. This leaves
    FP-growth with few, short transactions and small trees, even for very large baskets.
    """
    items = basket_items(raw)
    basket_count = _count_baskets(items)
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    # Put the rarer product first, so the self-join does not fan out on best-selling products.
    frequent_pairs = materialize(
        _with_basket_counts(count_shared_groups(items, min_count), items).selectExpr(
            "if(baskets_a <= baskets_b, a, b) AS a",
            "if(baskets_a <= baskets_b, b, a) AS b",
            "shared AS freq",
        )
    )
    edges = frequent_pairs.select("a", "b")
    candidate_triples = materialize(
        edges.join(edges.toDF("a", "c"), "a").join(
            edges.toDF("b", "c"), ["b", "c"], "left_semi"
        )
    )
    candidate_items = candidate_triples.selectExpr(
        "explode(array(a, b, c)) AS item"
    ).distinct()
    baskets = materialize(
        semi_join(items, candidate_items, "item")
        .groupBy("grp")
        .agg(*to_columns("collect_list(item) AS items"))
        .filter("size(items) >= 3")
    )
    frequent_triples = materialize(
        _match_basket_triples(baskets, candidate_triples)
        .groupBy("a", "b", "c")
        .agg(*to_columns("count(*) AS freq"))
        .filter(f"freq >= {min_count}")
    )
    pruned_baskets = (
        _match_basket_triples(
            baskets.filter("size(items) >= 4"), frequent_triples.drop("freq")
        )
        .selectExpr("grp", "explode(array(a, b, c)) AS item")
        .groupBy("grp", "item")
        .count()
        .filter("count >= 3")
        .groupBy("grp")
        .agg(*to_columns("collect_list(item) AS items"))
        .filter("size(items) >= 4")
    )
    itemsets = frequent_pairs.selectExpr("array(a, b) AS items", "freq").union(
        frequent_triples.selectExpr("array(a, b, c)", "freq")
    )
    with cached(pruned_baskets.select("items")) as transactions:
        if (transaction_count := transactions.count()) >= max(min_count, 1):
            # Subtract 0.5 so that floating-point rounding cannot shift the count threshold.
            mined_itemsets = (
                FPGrowth(minSupport=(min_count - 0.5) / transaction_count)
                .fit(transactions)
                .freqItemsets
            )
            itemsets = itemsets.union(
                materialize(mined_itemsets.filter("size(items) >= 4"))
            )
    return itemsets.selectExpr(
        "array_sort(items) AS codes",
        "size(items) AS set_size",
        "freq AS baskets",
        f"freq / {max(basket_count, 1)} AS support",
    )


def _match_basket_triples(baskets: DataFrame, triples: DataFrame) -> DataFrame:
    """Join each basket (``grp``) to every triple (a, b, c) contained in its ``items``."""
    return (
        baskets.selectExpr("grp", "items", "explode(items) AS a")
        .join(materialize(triples.select("a", "b").distinct()), "a")
        .filter("array_contains(items, b)")
        .join(triples, ["a", "b"])
        .filter("array_contains(items, c)")
        .drop("items")
    )


def product_pagerank(raw: DataFrame, damping: float = DAMPING_FACTOR) -> DataFrame:
    """Compute each product's neighbour count and PageRank in the co-purchase graph."""
    items = basket_items(raw)
    products = with_row_number(items.groupBy("item").count(), ["-count", "item"], "id")
    indexed_items = materialize(
        with_group_size(items)
        .join(products, "item")
        .selectExpr("grp", "id AS item", "size")
    )
    neighbour_counts, raw_scores = run_concurrently(
        raw.sparkSession,
        lambda: materialize(count_neighbours(indexed_items)),
        lambda: cooccurrence_pagerank(indexed_items, damping),
    )
    scored = (
        products.selectExpr("item AS stock_code", "id AS item")
        .join(neighbour_counts, "item", "left")
        .join(raw_scores, "item", "left")
        .fillna({"neighbours": 0, "visits": 1.0})
    )
    return scored.withColumn(
        "total", scored.agg(*to_columns("sum(visits)")).scalar()
    ).selectExpr("stock_code", "neighbours", "visits / total AS score")


def similar_invoices(raw: DataFrame) -> DataFrame:
    """Find pairs of baskets with at least 80% Jaccard similarity.

    Baskets smaller than ``MIN_BASKET_SIZE`` are ignored, and identical baskets are deduplicated
    before comparison. Candidates come from prefix filtering: similar baskets must share one of
    their rarest products. Two upper bounds on the overlap prune most candidates in the task that
    generates them, and the rest are verified by their exact overlap. There are no false negatives.
    """
    items = basket_items(raw)
    # Identify each product set by two independent 64-bit hashes; the collision risk is negligible.
    digest_expr = (
        "struct(bit_xor(xxhash64(item)) AS low, bit_xor(xxhash64(1, item)) AS high)"
    )
    baskets = (
        items.groupBy("grp")
        .agg(*to_columns("count(*) AS codes", f"{digest_expr} AS digest"))
        .filter(f"codes >= {MIN_BASKET_SIZE}")
    )
    distinct_baskets = baskets.groupBy("digest", "codes").agg(
        *to_columns("min(grp) AS kind", "count(*) AS size")
    )
    invoice_mapping = materialize(
        lookup_join(baskets, distinct_baskets, "digest", "codes").selectExpr(
            "kind", "grp AS invoice", "codes", "size"
        )
    )
    representative_items = items.join(
        invoice_mapping.filter("invoice = kind").selectExpr("kind AS grp", "codes"),
        "grp",
    )

    similar_pairs = _verified(
        materialize(_generate_candidate_pairs(representative_items)),
        representative_items,
    )
    invoice_pairs = (
        similar_pairs.join(
            invoice_mapping.selectExpr("kind AS a", "invoice AS first"), "a"
        )
        .repartition(get_shuffle_partitions(raw.sparkSession), "first")
        .join(invoice_mapping.selectExpr("kind AS b", "invoice AS second"), "b")
        .selectExpr(
            "least(first, second) AS invoice_a",
            "greatest(first, second) AS invoice_b",
            "shared AS shared_codes",
            "shared / either AS similarity",
        )
    )
    duplicate_baskets = invoice_mapping.filter("size > 1").selectExpr(
        "struct(kind, codes) AS grp", "invoice AS item", "size"
    )
    return invoice_pairs.union(
        generate_pairs(duplicate_baskets).selectExpr("a", "b", "grp.codes", "1D")
    )


def _generate_candidate_pairs(samples: DataFrame) -> DataFrame:
    """Return basket pairs that share a prefix product and pass the positional and bitmap filters.

    Positional filter: the overlap cannot exceed either basket's remaining product count
    (``ahead``) at their first shared product. Bitmap filter: the size of the symmetric difference
    is at least the Hamming distance between their bitmaps.
    """
    pairs = generate_pairs(with_group_size(materialize(_build_prefix_index(samples))))
    size_sum = "(a.codes + b.codes)"
    hamming_distance = " + ".join(
        f"bit_count(a.{column} ^ b.{column})" for column in _BITMAP_COLUMNS
    )
    overlap_bounds = (
        "least(a.ahead, b.ahead)",
        f"(({size_sum} - ({hamming_distance})) DIV 2)",
    )
    return (
        pairs.filter(
            " AND ".join(
                _meets_similarity_threshold(bound, f"({size_sum} - {bound})")
                for bound in overlap_bounds
            )
        )
        .selectExpr("a.grp AS a", "b.grp AS b", f"{size_sum} AS sizes")
        .distinct()
    )


def _meets_similarity_threshold(shared: str, either: str) -> str:
    return f"{shared} * {MIN_SIMILARITY.denominator} >= {either} * {MIN_SIMILARITY.numerator}"


def _build_prefix_index(samples: DataFrame) -> DataFrame:
    """Build an inverted index of baskets, keyed by their rarest products (the prefix).

    The prefix is one longer than the number of products a similar basket can be missing. Each
    entry holds the basket size, the number of products from that position onward, and a bitmap
    signature in which each product toggles one bit.
    """
    max_missing_ratio = 1 - MIN_SIMILARITY
    basket_window = "PARTITION BY grp ORDER BY count, item"
    unbounded_window = (
        f"{basket_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    bitmap_exprs = (
        f"bit_xor(if(bit DIV 64 = {index}, shiftleft(1L, bit % 64), 0)) OVER ({unbounded_window}) AS {column}"
        for index, column in enumerate(_BITMAP_COLUMNS)
    )
    entry_expr = (
        f"struct(grp, codes, codes - place + 1 AS ahead, {', '.join(_BITMAP_COLUMNS)})"
    )
    return (
        lookup_join(samples, samples.groupBy("item").count(), "item")
        .selectExpr("*", f"pmod(hash(item), {64 * len(_BITMAP_COLUMNS)}) AS bit")
        .selectExpr("*", f"row_number() OVER ({basket_window}) AS place", *bitmap_exprs)
        .filter(
            f"place <= codes * {max_missing_ratio.numerator} DIV {max_missing_ratio.denominator} + 1"
        )
        .selectExpr("item AS grp", f"{entry_expr} AS item")
    )


def _verified(candidates: DataFrame, samples: DataFrame) -> DataFrame:
    """Return similar candidates with their intersection (``shared``) and union (``either``) sizes."""
    overlaps = (
        candidates.join(samples.selectExpr("grp AS a", "item"), "a")
        .join(samples.selectExpr("grp AS b", "item"), ["b", "item"])
        .groupBy("a", "b")
        .agg(*to_columns("count(*) AS shared", "max(sizes) - count(*) AS either"))
    )
    return overlaps.filter(_meets_similarity_threshold("shared", "either"))
