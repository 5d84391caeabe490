"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.analytics.customers import rfm_metrics
from tillflow.functions import to_columns
from tillflow.session import cached, run_concurrently

NUM_SEGMENTS = 5
NUM_RESTARTS = 4

# Width, in standard deviations, of the grid cells used to bin customers for training.
GRID_CELL_SIZE = 0.05

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_customers(raw: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each customer to the nearest k-means centroid; segment 1 has the highest spend.

    k-means is trained on a fine grid of weighted cells, so the cost of its iterations and restarts
    is independent of the number of customers.
    """
    customers = rfm_metrics(raw)
    feature_exprs = _build_standardised_exprs(customers)
    centroids = sorted(
        _centres(customers, feature_exprs, num_segments),
        key=lambda centroid: -centroid[-1],
    )
    distance_exprs = ", ".join(
        "struct("
        + " + ".join(
            f"pow({expr} - ({coord!r}D), 2)"
            for expr, coord in zip(feature_exprs, centroid)
        )
        + f" AS distance, {segment_id} AS segment)"
        for segment_id, centroid in enumerate(centroids, start=1)
    )
    return customers.selectExpr(
        "*", f"array_min(array({distance_exprs})).segment AS segment"
    )


def _build_standardised_exprs(customers: DataFrame) -> list[str]:
    """Return a SQL expression per feature: ln(1 + x) scaled to zero mean and unit variance."""
    log_exprs = [f"log1p({col})" for col in _RFM_COLUMNS]
    stats = customers.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}))" for x in log_exprs)
    ).first()
    return [
        f"({x} - {mean!r}D) / {stddev!r}D" if stddev and stddev > 1e-12 else "0D"
        for x, (mean, stddev) in zip(log_exprs, stats)
    ]


def _centres(
    customers: DataFrame, feature_exprs: list[str], num_segments: int
) -> list[list[float]]:
    mean_exprs = ", ".join(f"avg({expr})" for expr in feature_exprs)
    cell_exprs = (
        f"floor({expr} / {GRID_CELL_SIZE}D) AS cell_{index}"
        for index, expr in enumerate(feature_exprs)
    )
    cells = (
        customers.groupBy(*to_columns(*cell_exprs))
        .agg(*to_columns(f"array({mean_exprs}) AS mean", "double(count(*)) AS weight"))
        .select(array_to_vector(F.col("mean")).alias("features"), "weight")
    )
    with cached(cells):
        first_cells = cells.head(num_segments + 1)
        if len(first_cells) <= num_segments:
            return [cell.features.tolist() for cell in first_cells] or [
                [0.0] * len(feature_exprs)
            ]

        def fit(seed: int):
            kmeans = KMeans(
                k=num_segments, weightCol="weight", seed=seed, maxIter=50, tol=5e-3
            )
            return kmeans.fit(cells)

        restarts = (lambda seed=seed: fit(seed) for seed in range(NUM_RESTARTS))
        models = run_concurrently(customers.sparkSession, *restarts)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
