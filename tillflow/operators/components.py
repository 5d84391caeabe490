"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than its diameter,
and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.operators.joins import lookup_join
from tillflow.session import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes themselves are omitted from the result.
    """
    edges = materialize(
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(edges):
        prev_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(prev_edges)
    return edges


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*to_columns("min(root) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbour(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, "root", how="left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(edges, _min_neighbour(edges), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and no root has any."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        *to_columns("count_if(points) AS roots", "count(*) AS roles")
    )
    return degrees.filter("roots > 0 AND roles > 1").isEmpty()
