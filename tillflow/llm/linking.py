"""Cluster verified near-duplicates from posting lists without comparing all pairs in a list.

Each text is first compared with one anchor: the text that most often has the smallest id in the
posting lists it probes. This resolves a group of near-duplicates with one comparison per member.
The remaining texts are then compared with a representative of each large cluster they share a list
with. After that, only candidates in different clusters are compared, since no other edge can change
the result, and only if they pass a bitmap filter (Sandes et al., 2020).
When the edges themselves are needed, :func:`every_link` verifies every pair that passes the filter.
In both cases, long posting lists are split into bounded-size tiles that can run in any task.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import to_columns
from tillflow.llm.runtime import make_arrow_udf, checkpoint
from tillflow.llm.words import exact_shingles, group_indices, shingle_sets
from tillflow.operators.components import connected_components
from tillflow.operators.joins import lookup_join
from tillflow.session import release, get_shuffle_partitions

DIGEST_EXPR = "unhex(sha2(coalesce(text, ''), 256))"

_BITMAP_WORDS = 16
_HAMMING_DISTANCE_EXPR = " + ".join(
    f"bit_count(sketch[{word}] ^ other_sketch[{word}])"
    for word in range(1, _BITMAP_WORDS + 1)
)
# Approximate number of probes, and of postings, in each tile of a posting list.
_LIST_BLOCK = 1024
# A cluster with more postings than this in a list gets its own key, probed only by other clusters.
_LARGE_CLASS = 32


def with_sketches(texts: DataFrame, width: int) -> DataFrame:
    """Add a ``sketch`` of each text's shingle set: its size, followed by an XOR bitmap.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric
    difference.
    """

    def compute_sketches(batch: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(batch, width)
        num_bits = 64 * _BITMAP_WORDS
        bit_indices = group_indices(offsets) * num_bits + (
            hashes % np.uint64(num_bits)
        ).astype(np.int64)
        bits = np.zeros(len(batch) * num_bits, np.uint8)
        np.bitwise_xor.at(bits, bit_indices, 1)
        bitmaps = np.packbits(bits).view(np.int64).reshape(-1, _BITMAP_WORDS)
        return pa.array(
            list(np.column_stack([np.diff(offsets), bitmaps])), pa.list_(pa.int64())
        )

    sketch_udf = make_arrow_udf(texts.sparkSession, compute_sketches, "array<long>")
    return texts.withColumn("sketch", sketch_udf("text"))


def _passes_sketch_filter(percent: int) -> str:
    return f"""{100 + percent} * greatest({_HAMMING_DISTANCE_EXPR}, abs(sketch[0] - other_sketch[0]))
        <= {100 - percent} * (sketch[0] + other_sketch[0])"""


def verified(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Verify candidate pairs (set_id, other) using their exact shingles rather than hashes.

    Adds the intersection size ``shared``, the union size ``either``, and ``linked``, which is true
    if the Jaccard similarity is at least ``percent``.
    """

    def compute_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(2)(lambda text: exact_shingles(text.encode(), width))
        sizes = []
        for left, right in zip(left_texts.to_pylist(), right_texts.to_pylist()):
            left_set = get_shingles(left)
            right_set = get_shingles(right)
            intersection_size = len(left_set & right_set)
            sizes.append(
                (intersection_size, len(left_set) + len(right_set) - intersection_size)
            )
        return pa.array(sizes, pa.struct({"shared": pa.int64(), "either": pa.int64()}))

    overlap_udf = make_arrow_udf(
        pairs.sparkSession, compute_overlap, "shared long, either long"
    )
    other_texts = texts.selectExpr("set_id AS other", "text AS other_text")
    return (
        pairs.join(texts.select("set_id", "text"), "set_id")
        .join(other_texts, "other")
        .select("set_id", "other", overlap_udf("text", "other_text").alias("sizes"))
        .select("set_id", "other", "sizes.*")
        .withColumn("linked", F.expr(f"100 * shared >= {percent} * either"))
    )


def _with_cluster_labels(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each set's current cluster id as ``label``."""
    labelled = lookup_join(
        df, clusters.withColumnRenamed("node", "set_id"), "set_id", how="left"
    )
    return labelled.withColumn("label", F.coalesce("root", "set_id")).drop("root")


def _union_probes_and_postings(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Union probes and postings into entries (key, set_id, probing)."""
    posting_entries = postings.selectExpr("key", "set_id", "false")
    return probes.selectExpr("key", "set_id", "true AS probing").union(posting_entries)


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Replicate entries by ``tile``, so each probe-posting pair of a key shares exactly one tile.

    Each key is split into a grid with a row per block of probes and a column per block of postings.
    """
    grid_sizes = entries.groupBy("key").agg(
        *to_columns(
            f"ceil(count_if(probing) / {_LIST_BLOCK}) AS height",
            f"ceil(count_if(NOT probing) / {_LIST_BLOCK}) AS width",
        )
    )
    tiles_expr = """CASE WHEN width IS NULL THEN array(0L)
        WHEN probing
        THEN transform(sequence(0, width - 1), x -> pmod(xxhash64(set_id), height) * width + x)
        ELSE transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64(set_id), width))
        END"""
    with_grid = lookup_join(
        entries, checkpoint(grid_sizes.filter("height * width > 1")), "key", how="left"
    )
    return with_grid.selectExpr(*entries.columns, f"explode({tiles_expr}) AS tile")


def _generate_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Generate candidate pairs (set_id, other) from entries (key, set_id, probing, label, sketch).

    A candidate pairs a probe with a posting that has the same key, a smaller id, a different label
    and a similar sketch.
    """
    tiled = _assign_tiles(entries)
    postings = tiled.filter("NOT probing").selectExpr(
        "key",
        "tile",
        "label AS other_label",
        "set_id AS other",
        "sketch AS other_sketch",
    )
    # Force the partition count and a sort-merge join. Spark would otherwise coalesce partitions and
    # choose a broadcast based on input size, which is a poor estimate of this join's cost.
    return (
        tiled.filter("probing")
        .repartition(get_shuffle_partitions(entries.sparkSession), "key", "tile")
        .join(postings.hint("merge"), ["key", "tile"])
        .filter(
            f"label <> other_label AND other < set_id AND {_passes_sketch_filter(percent)}"
        )
        .select("set_id", "other")
        .distinct()
    )


def _isolate_large_clusters(entries: DataFrame) -> DataFrame:
    """Give each large cluster in a posting list its own key, and copy other clusters' probes to it.

    The result is checkpointed because tiling reads it three times.
    """
    probes = entries.filter("probing")
    postings = entries.filter("NOT probing")
    large_clusters = checkpoint(
        postings.groupBy("key", "label")
        .agg(*to_columns("count(*) AS size", "min(set_id) AS first"))
        .filter(f"size > {_LARGE_CLASS}")
        .selectExpr("key", "label", "first", "xxhash64(key, label) AS own_key")
    )
    if large_clusters.isEmpty():
        return entries
    rekeyed_postings = lookup_join(
        postings, large_clusters, "key", "label", how="left"
    ).withColumn("key", F.coalesce("own_key", "key"))
    rekeyed_probes = (
        lookup_join(probes, large_clusters.withColumnRenamed("label", "visited"), "key")
        .filter("label <> visited AND first < set_id")
        .withColumn("key", F.col("own_key"))
    )
    rekeyed = rekeyed_postings.select(*entries.columns).union(
        rekeyed_probes.select(*entries.columns)
    )
    return probes.union(checkpoint(rekeyed))


def _filter_cross_cluster_entries(
    entries: DataFrame, texts: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the entries that can still merge two clusters, with their ``label`` and ``sketch``.

    An entry is kept only if the opposite side of its key contains a different cluster, and also a
    smaller id (for a probe) or a larger id (for a posting).
    """
    entries = _with_cluster_labels(entries.select("key", "set_id", "probing"), clusters)
    bound_exprs = [
        f"{agg}({name}) AS {agg}_{name}"
        for agg in ("min", "max")
        for name in ("label", "set_id")
    ]
    opposite_bounds = entries.groupBy("key", *to_columns("NOT probing AS probing")).agg(
        *to_columns(*bound_exprs)
    )
    cross_cluster = lookup_join(entries, opposite_bounds, "key", "probing").filter(
        """(min_label <> label OR max_label <> label)
           AND if(probing, min_set_id < set_id, set_id < max_set_id)"""
    )
    return checkpoint(
        cross_cluster.select(*entries.columns).join(
            texts.select("set_id", "sketch"), "set_id"
        )
    )


def _find_representative_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Return at most one candidate (set_id, other) per set and large cluster that share a key.

    A cluster has one representative per posting list, chosen by hash so it usually varies by list.
    """
    representatives = (
        entries.filter("NOT probing")
        .groupBy("key", "label")
        .agg(
            *to_columns(
                "count(*) AS size",
                "min_by(struct(set_id, sketch), hash(key, set_id)) envoy",
            )
        )
        .filter(f"size > {_LARGE_CLASS}")
        .selectExpr(
            "key",
            "label other_label",
            "envoy.set_id other",
            "envoy.sketch other_sketch",
        )
    )
    return (
        lookup_join(entries, representatives, "key")
        .filter(f"label <> other_label AND {_passes_sketch_filter(percent)}")
        .groupBy("set_id", "other_label")
        .agg(
            *to_columns(
                f"min_by(other, struct({_HAMMING_DISTANCE_EXPR}, other)) AS other"
            )
        )
        .drop("other_label")
    )


def link(
    probes: DataFrame, postings: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest set id in its connected component.

    Nodes that are their own root are omitted. ``postings`` (key, set_id) holds the posting lists.
    ``probes`` (key, set_id, anchor) gives the lists each set searches for smaller ids, and the
    smallest id in each. ``texts`` has set_id, text and sketch.
    """
    anchor_pairs = (
        probes.groupBy("set_id", "anchor")
        .count()
        .groupBy("set_id")
        .agg(*to_columns("min_by(anchor, struct(-count, anchor)) AS other"))
    )
    checked_pairs = checkpoint(verified(anchor_pairs, texts, percent, width))
    anchor_edges = checked_pairs.filter("linked").select("set_id", "other")
    clusters = connected_components(anchor_edges)

    entries = _filter_cross_cluster_entries(
        _union_probes_and_postings(probes, postings), texts, clusters
    )
    representative_pairs = checkpoint(_find_representative_pairs(entries, percent))
    if not representative_pairs.isEmpty():
        representative_edges = verified(
            representative_pairs, texts, percent, width
        ).filter("linked")
        clusters = connected_components(
            clusters.union(representative_edges.select("set_id", "other"))
        )
        entries = _filter_cross_cluster_entries(entries, texts, clusters)

    candidates = _generate_candidate_pairs(_isolate_large_clusters(entries), percent)
    unchecked_pairs = checkpoint(
        candidates.join(checked_pairs, ["set_id", "other"], "left_anti")
    )
    if unchecked_pairs.isEmpty():
        return clusters
    new_edges = checkpoint(verified(unchecked_pairs, texts, percent, width)).filter(
        "linked"
    )
    if new_edges.isEmpty():
        return clusters
    return connected_components(clusters.union(new_edges.select("set_id", "other")))


def every_link(
    probes: DataFrame, postings: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return each verified edge (set_id, other, shared, either) once. Inputs match :func:`link`."""
    entries = _union_probes_and_postings(probes, postings).join(
        texts.select("set_id", "sketch"), "set_id"
    )
    entries = checkpoint(entries.withColumn("label", F.col("set_id")))
    candidates = checkpoint(_generate_candidate_pairs(entries, percent))
    release(entries)
    return checkpoint(
        verified(candidates, texts, percent, width).filter("linked").drop("linked")
    )


def with_components(docs: DataFrame, sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``is_first`` to ``docs`` (doc_id, digest, has_words).

    ``sets`` (digest, set_id) identifies the texts passed to :func:`link`. Other texts are clustered
    only with their exact duplicates, and each text without words is a singleton cluster.
    """
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, digest)"
    first_by_digest = (
        docs.filter("has_words")
        .groupBy("digest")
        .agg(*to_columns(f"min({sort_key}) AS first"))
    )
    labelled = _with_cluster_labels(sets.select("digest", "set_id"), clusters).join(
        first_by_digest, "digest"
    )
    first_by_cluster = labelled.groupBy("label").agg(
        *to_columns("min(first) AS class_first")
    )
    canonical_by_set = lookup_join(labelled, first_by_cluster, "label").select(
        "digest", "class_first"
    )
    canonical_by_digest = first_by_digest.join(
        canonical_by_set, "digest", "left"
    ).selectExpr("digest", "coalesce(class_first, first) AS first")
    return lookup_join(docs, canonical_by_digest, "digest", how="left").selectExpr(
        *docs.columns,
        "if(first IS NULL, doc_id, first.doc_id) AS component_id",
        f"first IS NULL OR first = {sort_key} AS is_first",
    )
