"""Recommend unpurchased products based on what similar customers have bought.

Customers are clustered by purchase history, and all products are ranked once per cluster. No
customer is scored against the full catalogue and no product pairs are generated, so the cost stays
proportional to the size of the purchase history.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import top_n_per_key
from tillflow.operators.running import with_row_number
from tillflow.plans.filters import filter_orders
from tillflow.session import materialize

NUM_CLUSTERS = 16

# Clustering stops once the relative improvement in the objective falls below this value.
TOLERANCE = 0.01

# Smooth each cluster's scores towards the global rate, as if it had this many extra average
# customers.
PRIOR_CUSTOMERS = 10

# Maximum row count for broadcasting a per-customer or per-product table.
_BROADCAST_ROWS = 100_000


def recommend(
    raw: DataFrame, cut: date, places: int = 10, tastes: int = NUM_CLUSTERS
) -> DataFrame:
    """Return the top ``places`` unpurchased products per customer with an order before ``cut``.

    ``score`` is the smoothed fraction of the customer's cluster that has bought the product.
    """
    history = materialize(
        filter_orders(raw, "customer_id", "stock_code")
        .filter(f"invoice_date < DATE '{cut}'")
        .groupBy("customer_id", "stock_code")
        .agg(*to_columns("count(DISTINCT invoice_date) AS days"))
    )
    customer_count, product_count = history.selectExpr(
        "count(DISTINCT customer_id)", "count(DISTINCT stock_code)"
    ).first()
    if customer_count == 0:
        return history.selectExpr(
            "customer_id", "0 AS place", "stock_code", "0D AS score"
        )

    join_sizes = _JoinSizes(customer_count, product_count)
    customers = materialize(
        _cluster_customers(
            _build_tfidf_profiles(history, join_sizes), tastes, join_sizes
        )
    )
    rankings = _rank_products(
        history, join_sizes.per_customer(customers), tastes, product_count
    )
    # The top `owned + places` products include at least `places` that the customer has not bought.
    max_rank = f"least(owned + {places:d}, {product_count})"
    candidates = (
        customers.selectExpr(
            "customer_id", "taste", f"explode(sequence(1L, {max_rank})) AS rank"
        )
        .join(_with_join_hint(rankings, tastes * product_count), ["taste", "rank"])
        .join(history.hint("merge"), ["customer_id", "stock_code"], "left_anti")
    )
    top_products = top_n_per_key(candidates, ["customer_id"], "rank", places)
    return top_products.select("customer_id", "place", "stock_code", "score")


def _with_join_hint(df: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if the smaller side has few rows, and a sort-merge join otherwise.

    Without a hint, Spark estimates size from compressed bytes and ignores the rows added by
    explode. It would then collect the full history, or every customer's candidates, on the driver.
    """
    return df.hint("broadcast" if count <= _BROADCAST_ROWS else "merge")


@dataclass(frozen=True)
class _JoinSizes:
    """Customer and product counts, used to choose the join strategy for tables at those grains."""

    customers: int
    products: int

    def per_customer(self, df: DataFrame) -> DataFrame:
        return _with_join_hint(df, self.customers)

    def per_product(self, df: DataFrame) -> DataFrame:
        return _with_join_hint(df, self.products)


def _build_tfidf_profiles(history: DataFrame, join_sizes: _JoinSizes) -> DataFrame:
    """Build an L2-normalised TF-IDF vector for each customer.

    Weights are scaled and rounded to whole numbers so that sums do not depend on the order of
    addition, which keeps the clustering deterministic.
    """
    idf = history.groupBy("stock_code").agg(
        *to_columns(f"ln({join_sizes.customers + 1} / count(*)) AS rarity")
    )
    tfidf = lookup_join(history, join_sizes.per_product(idf), "stock_code").selectExpr(
        "customer_id", "stock_code", "double(ceil(100 * log1p(days) * rarity)) AS term"
    )
    norms = tfidf.groupBy("customer_id").agg(
        *to_columns("sqrt(sum(term * term)) AS length")
    )
    return materialize(
        lookup_join(tfidf, join_sizes.per_customer(norms), "customer_id").selectExpr(
            "customer_id", "stock_code", "double(ceil(1000 * term / length)) AS weight"
        )
    )


def _cluster_customers(
    profiles: DataFrame, tastes: int, join_sizes: _JoinSizes
) -> DataFrame:
    """Run spherical k-means on sparse profiles.

    Returns each customer's cluster ID (``taste``) and number of products bought (``owned``).
    """
    centroid_cols = [f"t{cluster_id}" for cluster_id in range(tastes)]
    # Initialise centroids as random directions; similar customers tend to get the same one.
    init_exprs = (
        f"pmod(xxhash64(stock_code, '{col}'), 201) - 100 AS {col}"
        for col in centroid_cols
    )
    assignments = _assign_nearest_cluster(
        profiles.selectExpr("*", *init_exprs), dict.fromkeys(centroid_cols, 1.0)
    )
    objective = 0.0
    while True:
        sum_exprs = (
            f"sum(if(taste = {cluster_id}, weight, 0)) AS t{cluster_id}"
            for cluster_id in range(tastes)
        )
        members = lookup_join(
            profiles, join_sizes.per_customer(assignments), "customer_id"
        )
        centroids = materialize(
            members.groupBy("stock_code").agg(*to_columns(*sum_exprs))
        )
        squared_norms = centroids.selectExpr(
            *(f"sum({col} * {col})" for col in centroid_cols)
        ).first()
        norms = {
            col: math.sqrt(squared_norm) or 1.0
            for col, squared_norm in zip(centroid_cols, squared_norms)
        }
        assignments = _assign_nearest_cluster(
            profiles.join(join_sizes.per_product(centroids), "stock_code"), norms
        )
        # A centroid's norm sums its members' cosine similarities, so the objective never decreases.
        prev_objective = objective
        objective = sum(norms.values())
        if objective - prev_objective < TOLERANCE * objective:
            return assignments


def _assign_nearest_cluster(
    profiles: DataFrame, centroid_norms: dict[str, float]
) -> DataFrame:
    cosine_exprs = ", ".join(
        f"sum(weight * {col}) / {norm!r}D" for col, norm in centroid_norms.items()
    )
    similarities = profiles.groupBy("customer_id").agg(
        *to_columns(f"array({cosine_exprs}) AS cosines", "count(*) AS owned")
    )
    cluster_expr = (
        "CAST(array_position(cosines, array_max(cosines)) - 1 AS int) AS taste"
    )
    return similarities.selectExpr("customer_id", cluster_expr, "owned")


def _rank_products(
    history: DataFrame, customers: DataFrame, tastes: int, product_count: int
) -> DataFrame:
    """Compute the ``score`` and ``rank`` of every product within each cluster."""
    cluster_sizes = dict(customers.groupBy("taste").count().collect())
    prior = f"{PRIOR_CUSTOMERS} * count(*) / {sum(cluster_sizes.values())}"
    score_exprs = ", ".join(
        f"(count_if(taste = {cluster_id}) + {prior}) / {cluster_sizes.get(cluster_id, 0) + PRIOR_CUSTOMERS}"
        for cluster_id in range(tastes)
    )
    scored = (
        history.join(customers, "customer_id")
        .groupBy("stock_code")
        .agg(*to_columns(f"array({score_exprs}) AS scores"))
        .selectExpr("stock_code", "posexplode(scores) AS (taste, score)")
    )
    return with_row_number(
        scored, ["taste", "-score", "stock_code"], "number"
    ).selectExpr(
        "taste", f"number - taste * {product_count}L AS rank", "stock_code", "score"
    )
