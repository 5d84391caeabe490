"""Exact top-k maximum inner product search, using cover trees over both queries and data.

The covering radii of two nodes give an upper bound on every score between them. The pair is pruned
if that bound is below the lowest k-th best score in the query node (Curtin and Ram, 2014).

Pruning happens at two levels. The top level of each tree partitions its vectors into cells across
the cluster. Each query cell first probes its most promising data block, and the resulting scores
prune cell pairs before more data is shuffled. The remaining pairs are split into tiles of bounded
size, each searched by a dual-tree traversal of the lower levels. Tile results are merged per query.
"""

import math
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.llm.runtime import checkpoint, prepare_workers
from tillflow.llm.words import counts_to_offsets, group_indices, positions_in_group

_BASE, _FANOUT, _LEAF_SIZE = 1.3, 8, 32
# Number of vectors sampled per cell when choosing the top-level centres.
_SAMPLES_PER_CELL = 16
_MIN_SCORE = np.iinfo(np.int64).min


@dataclass
class Node:
    """A cover tree node whose members lie within ``radius`` of ``centre``, itself a member."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list["Node"] = field(default_factory=list)
    # Pruning threshold for query nodes: a lower bound on every member's k-th best score.
    worst: float = -math.inf


def build_tree(points: np.ndarray, leaf_size: int = _LEAF_SIZE) -> Node:
    """Build a cover tree top-down using farthest-first traversal.

    A node shares its centre with its first child. Children cover their points at the parent's scale
    divided by the base, and their centres are farther apart than that. If this would exceed the
    fan-out, as it does in high dimensions, the scale shrinks by a smaller factor.
    """

    def compute_distances(members: np.ndarray, centre: int) -> np.ndarray:
        deltas = points[members] - points[centre]
        return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))

    all_indices = np.arange(len(points))
    root_distances = compute_distances(all_indices, 0)
    root = Node(points[0], root_distances.max(), all_indices)
    stack = [(root, 0, root_distances)]
    while stack:
        node, centre, min_distances = stack.pop()
        if len(node.members) <= leaf_size or node.radius == 0:
            continue
        centres = [centre]
        assignments = np.zeros(len(min_distances), int)
        while len(centres) < _FANOUT and min_distances.max() > node.radius / _BASE:
            centres.append(node.members[min_distances.argmax()])
            new_distances = compute_distances(node.members, centres[-1])
            assignments[new_distances < min_distances] = len(centres) - 1
            min_distances = np.minimum(min_distances, new_distances)
        for cell, centre in enumerate(centres):
            in_cell = assignments == cell
            node.children.append(
                Node(
                    points[centre], min_distances[in_cell].max(), node.members[in_cell]
                )
            )
            stack.append((node.children[-1], centre, min_distances[in_cell]))
    return root


def _compute_upper_bounds(
    query_centre: np.ndarray,
    query_radius: float,
    centres: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    """Return each data node's score upper bound against the query node, allowing for rounding error."""
    query_norm = np.linalg.norm(query_centre)
    norms = np.linalg.norm(centres, axis=1)
    max_norm_product = (query_norm + query_radius) * (norms + radii)
    return (
        centres @ query_centre
        + max_norm_product
        - query_norm * norms
        + 1e-9 * max_norm_product
    )


class TileSearch:
    """Finds the top ``k`` data rows for each query in a tile. Vectors are rows of integer matrices."""

    def __init__(
        self, query_ids, queries, data_ids, data, k: int, leaf_size: int = _LEAF_SIZE
    ):
        self._query_ids = query_ids
        self._data_ids = data_ids
        self._k = k
        self.scores = np.full((len(queries), k), _MIN_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0
        float_matrices = queries.astype(float), data.astype(float)
        # Floating point is faster, and exact as long as no sum exceeds 2 ** 53.
        is_exact = (
            math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in float_matrices)
            < 2**52
        )
        self._queries, self._data = float_matrices if is_exact else (queries, data)
        query_root, data_root = (
            build_tree(matrix, leaf_size) for matrix in float_matrices
        )
        # Flatten the data tree into arrays so that bound computations can be vectorized.
        self._nodes, self._below = [data_root], []
        for node_id, node in enumerate(self._nodes):
            first_child = len(self._nodes)
            self._below.append(
                range(first_child, first_child + len(node.children)) or [node_id]
            )
            self._nodes += node.children
        self._centres = np.array([node.centre for node in self._nodes])
        self._radii = np.array([node.radius for node in self._nodes])
        self._inner = np.array([bool(node.children) for node in self._nodes])
        self._seed(query_root)
        self._visit(query_root, np.zeros(1, int))

    def _seed(self, query_node: Node) -> float:
        """Initialize pruning thresholds from the data leaf centres, which are themselves data points."""
        if query_node.children:
            query_node.worst = min(map(self._seed, query_node.children))
        elif len(centres := self._centres[~self._inner]) > self._k:
            # Use the (k + 1)-th best bound, since one of the centres may be the query itself.
            lower_bounds = -_compute_upper_bounds(
                -query_node.centre, query_node.radius, centres, np.zeros(len(centres))
            )
            query_node.worst = np.sort(lower_bounds)[-self._k - 1]
        return query_node.worst

    def _visit(self, query_node: Node, node_ids: np.ndarray) -> None:
        """Expand unpruned data nodes down to the query node's scale, then recurse or score leaves."""
        scale = query_node.radius if query_node.children else -1
        while True:
            bounds = _compute_upper_bounds(
                query_node.centre,
                query_node.radius,
                self._centres[node_ids],
                self._radii[node_ids],
            )
            node_ids, bounds = (
                node_ids[bounds >= query_node.worst],
                bounds[bounds >= query_node.worst],
            )
            should_expand = self._inner[node_ids] & (self._radii[node_ids] > scale)
            if not should_expand.any():
                break
            child_ids = [
                child
                for node_id in node_ids[should_expand].tolist()
                for child in self._below[node_id]
            ]
            node_ids = np.concatenate([node_ids[~should_expand], child_ids])
        if query_node.children:
            for child in query_node.children:
                self._visit(child, node_ids)
            return
        # Score leaves with the highest bounds first, so each batch prunes more of the remaining ones.
        order, batch_size = np.argsort(-bounds), 2
        while len(order := order[bounds[order] >= query_node.worst]):
            data_indices = np.concatenate(
                [
                    self._nodes[node_id].members
                    for node_id in node_ids[order[:batch_size]]
                ]
            )
            for query_indices in np.array_split(
                query_node.members, math.ceil(len(query_node.members) / _LEAF_SIZE)
            ):
                self._compare(query_indices, data_indices)
            query_node.worst = max(
                query_node.worst, self.scores[query_node.members, -1].min()
            )
            order, batch_size = order[batch_size:], 4 * batch_size

    def _compare(self, query_indices: np.ndarray, data_indices: np.ndarray) -> None:
        k, ids = self._k, self._data_ids[data_indices]
        scores = (self._queries[query_indices] @ self._data[data_indices].T).astype(
            np.int64
        )
        scores[self._query_ids[query_indices, None] == ids] = _MIN_SCORE
        self.compared += scores.size
        rows, cols = np.nonzero(scores >= self.scores[query_indices, -1:])
        updated_rows, candidate_counts = np.unique(rows, return_counts=True)
        updated_queries = query_indices[updated_rows]
        all_scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[rows, cols]]
        )
        all_ids = np.concatenate([self.ids[updated_queries].ravel(), ids[cols]])
        order = np.lexsort(
            (all_ids, ~all_scores, np.concatenate([updated_rows.repeat(k), rows]))
        )
        top_indices = order[
            counts_to_offsets(candidate_counts + k)[:-1, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to matrix rows, zero-padded to the longest vector in any table."""
    vector_arrays = [table["vector"].combine_chunks() for table in tables]
    offset_arrays = [
        counts_to_offsets(vectors.value_lengths().to_numpy())
        for vectors in vector_arrays
    ]
    width = max(np.diff(offsets).max(initial=0) for offsets in offset_arrays)
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in vector_arrays]
    for matrix, vectors, offsets in zip(matrices, vector_arrays, offset_arrays):
        matrix[group_indices(offsets), positions_in_group(offsets)] = (
            vectors.flatten().to_numpy()
        )
    return matrices


def quantize(vector: str, scale: int) -> str:
    """Return a SQL expression for floor(scale * x) per component, null if it does not fit a long."""
    scaled_expr = f"{scale} * CAST(x AS double)"
    return f"transform({vector}, x -> if(abs({scaled_expr}) < 9e18, floor({scaled_expr}), NULL))"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm_expr = "aggregate(vector, 0D, (total, x) -> total + pow(x, 2))"
    return checkpoint(
        vectors.selectExpr(
            "CAST(id AS long) AS id", "CAST(vector AS array<long>) AS vector"
        )
        .filter(f"id IS NOT NULL AND {squared_norm_expr} < 9e18")
        .groupBy("id")
        .agg(*to_columns("min(vector) AS vector"))
    )


class CellIndex(NamedTuple):
    """The top level of a cover tree. ``rows`` assigns each vector a ``cell`` and a ``block`` in it.

    The other fields have one entry per cell. A skewed cell, such as one full of duplicate vectors,
    is split into many blocks.
    """

    rows: DataFrame
    centres: pa.Table
    radii: np.ndarray
    sizes: np.ndarray
    blocks: np.ndarray


def _build_cell_index(vectors: DataFrame, block_size: int, max_cells: int) -> CellIndex:
    """Choose centres from a sample by farthest-first traversal and assign each vector to the nearest."""
    target_cells = min(vectors.count() // block_size + 1, max_cells)
    sample = (
        vectors.orderBy(*to_columns("xxhash64(id)"))
        .limit(target_cells * _SAMPLES_PER_CELL)
        .toArrow()
    )
    points = _to_padded_matrices(sample)[0].astype(float)
    centre_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(centre_indices) < target_cells and min_distances.max(initial=0) > 0:
        centre_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[centre_indices[-1]], axis=1)
        )
    centres = sample.take(np.array(centre_indices, int))

    def assign_cells(batches):
        for batch in filter(len, batches):
            points, centre_matrix = (
                m.astype(float) for m in _to_padded_matrices(pa.table(batch), centres)
            )
            cells = (
                (centre_matrix**2).sum(axis=1) - 2 * points @ centre_matrix.T
            ).argmin(axis=1)
            distances = np.linalg.norm(points - centre_matrix[cells], axis=1)
            columns = [*batch.columns, pa.array(cells), pa.array(distances)]
            yield pa.record_batch(columns, [*batch.column_names, "cell", "distance"])

    assigned = vectors.mapInArrow(
        assign_cells, "id long, vector array<long>, cell long, distance double"
    )
    rows = checkpoint(assigned)
    radii = np.zeros(len(centre_indices))
    sizes = np.zeros(len(centre_indices), int)
    cell_stats = rows.groupBy("cell").agg(*to_columns("max(distance)", "count(*)"))
    for cell, radius, size in cell_stats.collect():
        radii[cell], sizes[cell] = radius, size
    block_counts = sizes // block_size + 1
    block_counts_expr = f"array({', '.join(map(str, [*block_counts, 1]))})"
    bucketed = rows.selectExpr(
        "id",
        "vector",
        "cell",
        f"pmod(xxhash64(id), {block_counts_expr}[cell]) AS block",
    )
    return CellIndex(bucketed, centres, radii, sizes, block_counts)


def _search_tiles(
    queries: CellIndex, data: CellIndex, k: int, cell_pairs: dict[str, np.ndarray]
) -> DataFrame:
    """Search each block of ``query_cell`` against blocks ``first`` to ``last`` of ``data_cell``."""

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(data_table):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
            )
        query_ids, (query_matrix, data_matrix) = query_table[
            "id"
        ].to_numpy(), _to_padded_matrices(query_table, data_table)
        result = TileSearch(
            query_ids, query_matrix, data_table["id"].to_numpy(), data_matrix, k
        )
        has_match = result.scores != _MIN_SCORE
        return pa.table(
            {
                "query_id": query_ids[np.nonzero(has_match)[0]],
                "vec_id": result.ids[has_match],
                "score": result.scores[has_match],
            }
        )

    pairs_table = pa.table(
        cell_pairs | {"query_blocks": queries.blocks[cell_pairs["query_cell"]]}
    )
    tile_keys = ("query_cell", "query_block", "data_cell", "data_block")

    def group_by_tile(index: CellIndex, side: str):
        tiles = (
            index.rows.sparkSession.createDataFrame(pairs_table)
            .filter("first <= last")
            .selectExpr("*", "explode(sequence(0L, query_blocks - 1)) AS query_block")
            .selectExpr("*", "explode(sequence(first, last)) AS data_block")
        )
        join_keys = [f"{side}_cell", f"{side}_block"]
        return (
            index.rows.toDF("id", "vector", *join_keys)
            .join(tiles.select(*tile_keys), join_keys)
            .groupBy(*tile_keys)
        )

    return (
        group_by_tile(queries, "query")
        .cogroup(group_by_tile(data, "data"))
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )


class SearchResult(NamedTuple):
    """The top-k ``neighbours`` and the fraction of (query, data) pairs pruned before the shuffle."""

    neighbours: DataFrame
    pruned_share: float


def search(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    query_block: int = 2048,
    data_block: int = 8192,
    max_cells: int = 1024,
) -> SearchResult:
    """Run the search described in :func:`top_k` and also report the fraction of pairs pruned.

    Each task holds about ``query_block`` plus ``data_block`` vectors. ``max_cells`` limits the samples
    and cell statistics collected to the driver. None of these settings changes the neighbours found.
    """
    prepare_workers(data.sparkSession)
    query_index = _build_cell_index(
        _filter_valid_vectors(queries), query_block, max_cells
    )
    data_index = _build_cell_index(_filter_valid_vectors(data), data_block, max_cells)
    query_centres, data_centres = (
        m.astype(float)
        for m in _to_padded_matrices(query_index.centres, data_index.centres)
    )
    cells = np.arange(len(query_centres) if len(data_centres) else 0)
    best_data_cells = np.array(
        [(data_centres @ query_centres[cell]).argmax() for cell in cells], int
    )
    probe_pairs = {
        "query_cell": cells,
        "data_cell": best_data_cells,
        "first": 0 * cells,
        "last": 0 * cells,
    }
    probe_results = checkpoint(_search_tiles(query_index, data_index, k, probe_pairs))

    min_scores = probe_results.groupBy("query_id").agg(
        *to_columns("min(score) AS score", "count(*) AS found")
    )
    kth_scores = min_scores.filter(f"found = {k:d}").withColumnRenamed("query_id", "id")
    is_candidate = np.ones((len(cells), len(data_centres)), bool)
    cell_thresholds = (
        kth_scores.join(query_index.rows, "id")
        .groupBy("cell")
        .agg(*to_columns("min(score)", "count(*)"))
    )
    for cell, threshold, count in cell_thresholds.collect():
        if count == query_index.sizes[cell]:
            bounds = _compute_upper_bounds(
                query_centres[cell],
                query_index.radii[cell],
                data_centres,
                data_index.radii,
            )
            is_candidate[cell] = bounds >= threshold
    query_cell, data_cell = np.nonzero(is_candidate)
    remaining_pairs = {
        "query_cell": query_cell,
        "data_cell": data_cell,
        "first": (data_cell == best_data_cells[query_cell]).astype(int),
        "last": data_index.blocks[data_cell] - 1,
    }
    neighbours = (
        probe_results.union(_search_tiles(query_index, data_index, k, remaining_pairs))
        .selectExpr(
            "query_id",
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank",
            *("vec_id", "score"),
        )
        .filter(f"rank <= {k:d}")
    )
    pair_counts = np.outer(query_index.sizes[cells].astype(float), data_index.sizes)
    return SearchResult(
        neighbours, pair_counts[~is_candidate].sum() / max(pair_counts.sum(), 1)
    )


def top_k(
    queries: DataFrame, data: DataFrame, k: int, **search_options: int
) -> DataFrame:
    """Return up to ``k`` data rows with the highest inner product for each query.

    Both inputs need an ``id`` and an integer ``vector``; other columns are ignored. The output has
    query_id, a 1-based rank, vec_id and score. Ties go to the smaller id, and self-matches by id are
    excluded. If either input is empty, so is the result. ``search_options`` are passed to :func:`search`.

    Rows are dropped if the id, the vector or any component is null, or if a score could overflow a
    long. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    """
    return search(queries, data, k, **search_options).neighbours
