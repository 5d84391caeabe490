"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch and split into equal-sized blocks. The schedule
follows the van der Corput sequence and assigns each point to the source whose cumulative weight
interval contains it. A source's n-th slot takes its n-th block, so every contiguous range of the
mix matches the source weights to within a few blocks. Only built-in Spark functions are used, and
no step collects a whole source into a single task.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import to_columns
from tillflow.llm.runtime import DOCUMENT_KEY, checkpoint, deduplicate_by_key
from tillflow.operators.joins import join_null_safe
from tillflow.operators.running import with_running_aggregates

Weights = Mapping[str | None, float] | Sequence[float]

WORD_COUNT_EXPR = (
    r"CAST(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0) AS long)"
)

_POINTS_PER_ROW = 4096


class MixPlan(NamedTuple):
    """The documents in a mix and their placement in blocks.

    ``documents`` has one row per input row, with a ``row`` id, its size and its source's target.
    ``pieces`` has one row per document span: ``words`` words of document ``row``, starting at
    ``first_word``, placed at word ``offset`` of the block at ``position``, for the given ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled, including repeats."""
        word_counts = self.pieces.groupBy("row").agg(*to_columns("sum(words) AS taken"))
        return self.documents.join(word_counts, "row", "left").fillna(0, "taken")


def _build_weight_column(weights: Weights) -> Column:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("there must be weights, and none of them negative")
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_rank") % len(weights)
        ]
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def compute_source_targets(
    doc_sizes: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Return one row per source with its ``target`` word count and its range of schedule points.

    This is water-filling: repeatedly capping sources and redistributing the excess converges to a
    single level of words per unit weight. With sources ordered by when they reach their cap, that
    level is the maximum, over all prefixes of capped sources, of the level left for the rest.
    """
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturation_order = "ORDER BY try_divide(cap, weight), source_rank"
    return (
        doc_sizes.groupBy("source")
        .agg(*to_columns("sum(size) AS source_size", "count(*) AS source_rows"))
        .selectExpr(
            "*", "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_rank"
        )
        .withColumn("weight", _build_weight_column(weights))
        .withColumn(
            "cap", F.col("source_size") * F.when(F.col("weight") > 0, max_epochs)
        )
        .fillna(0, "cap")
        .withColumn("budget", F.sum("source_size").over(global_window) * float(share))
        .selectExpr(
            "*",
            f"""try_divide(
                    budget - (sum(cap) OVER ({saturation_order} ROWS UNBOUNDED PRECEDING) - cap),
                    sum(weight) OVER (ORDER BY try_divide(cap, weight) DESC, source_rank DESC
                                      ROWS UNBOUNDED PRECEDING)) AS level""",
        )
        .selectExpr(
            "*", "least(CAST(cap AS double), weight * max(level) OVER ()) AS target"
        )
        .selectExpr("*", "least(CAST(round(target) AS long), floor(cap)) AS quota")
        .selectExpr("*", f"(quota + {block_words - 1}) div {block_words} AS blocks")
        .selectExpr(
            *(
                "source",
                "source_rank",
                "source_size",
                "source_rows",
                "target",
                "quota",
                "blocks",
            ),
            "sum(blocks) OVER (ORDER BY source_rank ROWS UNBOUNDED PRECEDING) AS points_end",
            "sum(blocks) OVER () AS all_points",
        )
    )


def _count_preceding_points(upper_bound: str) -> str:
    """Return SQL counting van der Corput points below ``upper_bound`` that precede ``point``.

    The sequence visits integers in bit-reversed order. Each predecessor of ``point`` has a zero at
    one of its set bits and matches it on all lower bits, giving one arithmetic progression per bit.
    """
    return f"""aggregate(sequence(0, 61), 0L, (total, bit) -> total + if(
        getbit(point, bit) = 0, 0,
        shiftright({upper_bound} - point % shiftleft(1L, bit) + shiftleft(2L, bit) - 1, bit + 1)))"""


def build_schedule(sources: DataFrame) -> DataFrame:
    """Return each slot's ``position`` in the mix, its source, and its ``block`` rank in the source.

    Ranks are computed in closed form, so no sort or window is needed.
    """
    return (
        sources.filter("blocks > 0")
        .selectExpr(
            "*",
            f"explode(sequence(points_end - blocks, points_end - 1, {_POINTS_PER_ROW})) AS first",
        )
        .repartition("first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_POINTS_PER_ROW}, points_end) - 1)) AS point",
        )
        .selectExpr(
            f"{_count_preceding_points('all_points')} AS position",
            "source_rank",
            f"{_count_preceding_points('points_end')} - {_count_preceding_points('points_end - blocks')} AS block",
        )
    )


def _build_shuffled_blocks(
    documents: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs and split them into blocks, up to its quota."""
    doc_epochs = (
        documents.filter("size > 0 AND quota > 0")
        .selectExpr("*", "explode(sequence(0L, (quota - 1) div source_size)) AS epoch")
        .selectExpr(
            *("row", "source_rank", "size", "quota", "epoch"),
            f"xxhash64({seed}, epoch, document) AS draw",
            "ceil(sqrt(source_rows)) AS buckets",
        )
    )
    running_totals = with_running_aggregates(
        doc_epochs,
        ["source_rank"],
        bucket="epoch * buckets + pmod(draw, buckets)",
        order="draw, row",
        sums={"reached": "size"},
    )
    return (
        running_totals.selectExpr(
            "*", "reached - size AS begin", "least(reached, quota) AS stop"
        )
        .filter("begin < stop")
        .selectExpr(
            "*",
            f"explode(sequence(begin div {block_words}, (stop - 1) div {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(begin, block * {block_words}) AS first")
        .selectExpr(
            *("source_rank", "block", "row", "epoch"),
            f"first % {block_words} AS offset",
            "first - begin AS first_word",
            f"least(stop, (block + 1) * {block_words}) - first AS words",
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``docs`` (doc_id, source, text).

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a
    list assigned round-robin to the sources in code point order. Null counts as a source and sorts
    last. Each source is capped at ``max_epochs`` epochs, and its excess is redistributed to the
    others by weight. Targets are met to the exact word, so a source's last block may be partial and
    its last document truncated.

    Null and empty texts have size 0 and are never sampled. Every row is a separate document
    regardless of its id, and other columns are ignored. The mix is deterministic for a given input
    and seed, and empty input gives an empty mix.
    """
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", "text").selectExpr(
            "monotonically_increasing_id() AS row",
            f"{DOCUMENT_KEY} AS document",
            "source",
            f"{WORD_COUNT_EXPR} AS size",
        )
    )
    sources = checkpoint(
        compute_source_targets(doc_sizes, weights, share, max_epochs, block_words)
    )
    documents = join_null_safe(doc_sizes, sources, ["source"], "inner")
    pieces = _build_shuffled_blocks(documents, block_words, seed).join(
        build_schedule(sources), ["source_rank", "block"]
    )
    return MixPlan(
        documents.select(
            "row",
            "document",
            "document.doc_id",
            "source",
            "size",
            "source_size",
            "target",
        ),
        pieces.select("position", "offset", "row", "epoch", "first_word", "words"),
    )


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the rows of ``docs`` in :func:`plan_mix` order, once for each time they are sampled.

    Texts are never truncated: a source's last document is included if at least half of it is
    sampled. Rows with the same id, text and source are all emitted as the same representative row,
    chosen by a hash of its other columns.
    """
    plan = plan_mix(docs, weights, **options)
    occurrences = checkpoint(
        plan.pieces.groupBy("row", "epoch")
        .agg(
            *to_columns("min(struct(position, offset)) AS place", "sum(words) AS taken")
        )
        .join(plan.documents, "row")
        .filter("2 * taken >= size")
        .selectExpr("struct(document, source) AS key", "place")
    )
    keyed_docs = docs.select(
        F.expr(f"struct({DOCUMENT_KEY} AS document, source) AS key"),
        F.struct("*").alias("row"),
    )
    return (
        deduplicate_by_key(keyed_docs)
        .join(occurrences, "key")
        .orderBy("place")
        .select("row.*")
    )
