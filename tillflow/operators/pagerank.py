"""PageRank on a co-occurrence graph, where edge weight is the number of groups two items share.

The graph is never materialised. Each propagation step is two aggregations: over each group's
items, then over each item's groups. The graph is undirected, so the ranks solve a symmetric linear
system, and the conjugate gradient method needs far fewer iterations than power iteration.
"""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.operators.joins import lookup_join
from tillflow.session import materialize, release

MAX_ITERATIONS = 100

# The scalars needed for the convergence check and the next conjugate gradient update.
_ITERATION_AGGREGATES = (
    "max(abs(residual)) AS worst",
    "sum(residual * residual / strength) AS norm",
    "sum(direction * product) AS curvature",
    "sum(residual * product / strength) AS cross",
    "sum(product * product / strength) AS square",
)


def cooccurrence_pagerank(
    members: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the unnormalised PageRank (``visits``) of each ``item``.

    ``members`` must also have the columns ``grp`` and ``size`` (the group size).

    Visits solve v = 1 + damping * W * (v / strength), so an isolated item would have 1, and ranks
    are visits divided by their sum. Each value has a relative error of at most ``tolerance``,
    because the largest residual of this system bounds every relative error.
    """
    items = materialize(
        members.groupBy("item").agg(
            *to_columns("count(*) AS groups", "sum(size - 1) AS strength")
        )
    )
    item_count, total_strength = items.selectExpr("count(*)", "sum(strength)").first()
    if item_count == 0:
        return items.selectExpr("item", "0D AS visits")

    # x is visits / strength. Start from the stationary distribution without teleportation.
    initial_x = item_count / (1 - damping) / total_strength
    state = items.selectExpr(
        "*",
        f"{initial_x!r}D AS x",
        f"1 - {(1 - damping) * initial_x!r}D * strength AS residual",
    ).selectExpr("*", "residual / strength AS direction")

    last_materialized = items
    for _ in range(MAX_ITERATIONS):
        state = materialize(_with_matvec_product(state, members, damping))
        release(last_materialized)
        last_materialized = state
        stats = state.selectExpr(*_ITERATION_AGGREGATES).first()
        alpha = stats["norm"] / stats["curvature"] if stats["curvature"] > 0 else 0.0
        if stats["worst"] <= tolerance:
            return state.selectExpr(
                "item", f"strength * (x + {alpha!r}D * direction) AS visits"
            )
        next_norm = (
            stats["norm"] - 2 * alpha * stats["cross"] + alpha**2 * stats["square"]
        )
        beta = max(next_norm, 0.0) / stats["norm"]
        residual_expr = f"(residual - {alpha!r}D * product)"
        state = state.selectExpr(
            *items.columns,
            f"x + {alpha!r}D * direction AS x",
            f"{residual_expr} AS residual",
            f"{residual_expr} / strength + {beta!r}D * direction AS direction",
        )
    raise RuntimeError(f"ranks did not settle within {MAX_ITERATIONS} passes")


def _with_matvec_product(
    state: DataFrame, members: DataFrame, damping: float
) -> DataFrame:
    """Add ``product``, the system matrix multiplied by the search direction."""
    memberships = members.select("grp", "item")
    group_totals = (
        memberships.join(state.select("item", "direction"), "item")
        .groupBy("grp")
        .agg(*to_columns("sum(direction) AS total"))
    )
    item_totals = (
        lookup_join(memberships, group_totals, "grp")
        .groupBy("item")
        .agg(*to_columns("sum(total) AS total"))
    )
    product_expr = (
        f"strength * direction - {damping!r}D * (total - groups * direction) AS product"
    )
    return state.join(item_totals, "item").selectExpr(*state.columns, product_expr)
