"""Exact Jaccard similarity self-join on word shingles, using pigeonhole-based filtering.

Similar sets differ in at most a known number of elements, their tolerance. The shingle space is
hash-partitioned into segments, with more segments for size bands that hold larger sets. Each
segment of a set is allocated 0, 1 or 2 probe units, for a total of tolerance + 1. By the pigeonhole
principle, any similar set then has a segment where it differs in fewer elements than the number of
units allocated. One unit matches an identical subset, and two units also match a subset with one
element deleted on either side. Units are allocated to the shortest posting lists (Deng, Li, Wen and
Feng, 2015).

Most sets can allocate all their units to subsets that no other set shares. A screening pass over
the subsets alone prunes these, and only the remaining sets are indexed with their deletions.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import to_columns
from tillflow.llm.linking import (
    DIGEST_EXPR,
    every_link,
    link,
    with_components,
    with_sketches,
)
from tillflow.llm.runtime import (
    checkpoint,
    deduplicate_by_key,
    prepare_workers,
    iter_slices,
)
from tillflow.llm.words import (
    SHINGLE_WORDS,
    mix64,
    counts_to_offsets,
    group_indices,
    positions_in_group,
    shingle_sets,
)
from tillflow.operators.components import connected_components
from tillflow.operators.joins import anti_join, lookup_join
from tillflow.session import release, get_shuffle_partitions, run_with_cleanup

# Segments per probe unit needed by a band's largest set. The surplus lets it skip long lists.
_SEGMENTS_PER_UNIT = 1.3
# Target bytes of input text whose subsets are handled by one screening task.
_BUCKET_BYTES = 24 * 2**20

_SCREENING_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "subsets": pa.binary(),
        "owners": pa.binary(),
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "home": pa.bool_(),
        "owner": pa.int64(),
        "spare": pa.int64(),
    }
)
_SCREENING_DDL = """bucket int, subsets binary, owners binary, doc_id long, digest binary,
    n_shingles long, home boolean, owner long, spare long"""


class SegmentedSets(NamedTuple):
    """Sets partitioned into segments. An entry is a (set, band) pair and has its own segments."""

    texts: np.ndarray
    bands: np.ndarray
    tolerances: np.ndarray
    segment_offsets: np.ndarray
    subsets: np.ndarray
    elements: np.ndarray
    element_segments: np.ndarray


class Join(NamedTuple):
    """Self-join result, with exact duplicates grouped by the ``digest`` of their text.

    ``members`` has one row per document: doc_id, digest, n_shingles, component_id and ``n_links``,
    the number of other documents it is similar to. ``pairs`` has one row per similar pair of
    distinct texts: ``digest`` < ``other_digest``, and the intersection size (``shared``) and union
    size (``either``) of their shingle sets.
    """

    members: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class PartitionScheme:
    """Size bands and segments for a ``percent`` similarity threshold on ``width``-word shingles."""

    percent: int
    width: int

    def band_starts(self) -> np.ndarray:
        """Return each band's minimum set size. Similar sets fall in the same or adjacent bands."""
        growth = max(1.5, (100 / self.percent) ** 2)
        starts = [1]
        while starts[-1] < 2**31:
            starts.append(math.ceil(starts[-1] * growth))
        return np.array(starts)

    def split(self, hashes: np.ndarray, offsets: np.ndarray) -> SegmentedSets:
        """Assign each shingle set to its bands and partition it into segments.

        A pair is compared in the band of its smaller set, so a set may also get an entry in the
        band below. The home-band entries of all sets come first, in input order.
        """
        starts = self.band_starts()
        sizes = np.diff(offsets)
        percent = self.percent
        home_bands = np.searchsorted(starts, sizes.clip(1), "right") - 1
        lower_band_sets = np.flatnonzero(
            (home_bands > 0) & (percent * sizes <= 100 * (starts[home_bands] - 1))
        )
        texts = np.concatenate([np.arange(len(sizes)), lower_band_sets])
        bands = np.concatenate([home_bands, home_bands[lower_band_sets] - 1])
        band_max_sizes = starts[bands + 1] - 1
        max_match_sizes = np.concatenate(
            [100 * sizes // percent, band_max_sizes[len(sizes) :]]
        )
        tolerances = (
            (100 - percent) * (sizes[texts] + max_match_sizes) // (100 + percent)
        )
        unit_counts = (100 - percent) * band_max_sizes // percent + 1
        segment_counts = np.ceil(_SEGMENTS_PER_UNIT * unit_counts).astype(np.int64)
        segment_offsets = counts_to_offsets(segment_counts)

        element_offsets = counts_to_offsets(sizes[texts])
        entry_indices = group_indices(element_offsets)
        elements = hashes[
            offsets[texts][entry_indices] + positions_in_group(element_offsets)
        ]
        scaled_hashes = (elements >> np.uint64(32)).astype(np.int64) * segment_counts[
            entry_indices
        ]
        element_segments = segment_offsets[entry_indices] + (scaled_hashes >> 32)
        segment_ids = (
            (bands[group_indices(segment_offsets)] + 1) << 32
        ) + positions_in_group(segment_offsets)
        subsets = mix64(segment_ids.astype(np.uint64))
        np.add.at(subsets, element_segments, elements)
        return SegmentedSets(
            texts,
            bands,
            tolerances,
            segment_offsets,
            subsets,
            elements,
            element_segments,
        )


def _build_screening_batch(**columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    all_columns = {
        name: columns.get(name, pa.nulls(num_rows)) for name in _SCREENING_SCHEMA.names
    }
    return pa.record_batch(all_columns).cast(_SCREENING_SCHEMA)


def _pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _screen_batch(
    batch: pa.RecordBatch, scheme: PartitionScheme, num_buckets: int
) -> Iterator:
    """Yield the subsets for each bucket, then an initial ``spare`` count per document and band.

    ``spare`` is the number of non-empty subsets unique within the batch, minus the tolerance.
    Duplicate texts are screened once. A subset that repeats in the batch is known to be shared and
    is emitted once with owner 0, so a bucket receives each subset at most once per batch.
    """
    _, distinct_rows, row_to_text = np.unique(
        batch["digest"].to_numpy(zero_copy_only=False),
        return_index=True,
        return_inverse=True,
    )
    texts = batch["text"].take(distinct_rows)
    entries, subsets, counts = [], [], []
    for text_slice in iter_slices(texts):
        hashes, offsets = shingle_sets(texts[text_slice], scheme.width)
        segmented = scheme.split(hashes, offsets)
        is_nonempty = np.zeros(len(segmented.subsets), bool)
        is_nonempty[segmented.element_segments] = True
        subsets.append(segmented.subsets[is_nonempty])
        counts.append(
            np.add.reduceat(is_nonempty, segmented.segment_offsets[:-1], dtype=np.int64)
        )
        is_home_band = np.arange(len(segmented.texts)) < len(offsets) - 1
        sizes = np.diff(offsets)[segmented.texts]
        entries.append(
            [
                segmented.texts + text_slice.start,
                segmented.bands,
                segmented.tolerances,
                sizes,
                is_home_band,
            ]
        )
    entry_to_text, bands, tolerances, sizes, is_home_band = map(
        np.concatenate, zip(*entries)
    )
    subsets = np.concatenate(subsets)
    subset_to_entry = group_indices(counts_to_offsets(np.concatenate(counts)))
    digests = batch["digest"].take(distinct_rows).to_pylist()
    digest_prefixes = np.frombuffer(
        b"".join(digest[:8] for digest in digests), np.uint64
    )
    owners = (
        mix64(digest_prefixes[entry_to_text] + bands.astype(np.uint64)) | np.uint64(1)
    ).view(np.int64)

    _, first_indices, frequencies = np.unique(
        subsets, return_index=True, return_counts=True
    )
    is_unique = np.zeros(len(subsets), bool)
    is_unique[first_indices[frequencies == 1]] = True
    spare_counts = (
        np.bincount(subset_to_entry[is_unique], minlength=len(owners)) - tolerances
    )
    first_indices.sort()
    bucket_ids = (
        (subsets[first_indices] >> np.uint64(32)) % np.uint64(num_buckets)
    ).astype(np.int32)
    emit_order = first_indices[np.argsort(bucket_ids, kind="stable")]
    used_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    yield _build_screening_batch(
        bucket=used_buckets,
        subsets=_pack_binary_array(
            subsets[emit_order].astype(np.uint32), counts_to_offsets(bucket_sizes)
        ),
        owners=_pack_binary_array(
            owners[subset_to_entry[emit_order]] * is_unique[emit_order],
            counts_to_offsets(bucket_sizes),
        ),
    )
    for home_flag in (True, False):
        text_to_entry = np.full(len(texts), -1)
        text_to_entry[entry_to_text[is_home_band == home_flag]] = np.flatnonzero(
            is_home_band == home_flag
        )
        rows = np.flatnonzero(text_to_entry[row_to_text] >= 0)
        row_entries = text_to_entry[row_to_text[rows]]
        yield _build_screening_batch(
            bucket=(rows + int(digest_prefixes[0] % np.uint64(num_buckets)))
            % num_buckets,
            doc_id=batch["doc_id"].take(rows),
            digest=batch["digest"].take(rows),
            n_shingles=sizes[row_entries],
            home=is_home_band[row_entries],
            owner=owners[row_entries],
            spare=spare_counts[row_entries],
        )


def _screen_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass document rows through, and emit a ``spare`` delta of -1 per subset an owner shares.

    Subsets are compared by 32-bit hash. A collision only sends a set on to the exact stages.
    """
    subsets, owners = bytearray(), bytearray()
    for batch in batches:
        yield batch.filter(batch["subsets"].is_null())
        subsets += b"".join(batch["subsets"].drop_null().to_pylist())
        owners += b"".join(batch["owners"].drop_null().to_pylist())
    if not subsets:
        return
    subsets = np.frombuffer(subsets, np.uint32)
    owners = np.frombuffer(owners, np.int64)
    order = np.argsort(subsets)
    subsets, owners = subsets[order], owners[order]
    shared_subsets = subsets[1:][
        (subsets[1:] == subsets[:-1]) & (owners[1:] != owners[:-1])
    ]
    is_shared = np.isin(subsets, shared_subsets) & (owners != 0)
    subset_owners = pa.table({"subset": subsets[is_shared], "owner": owners[is_shared]})
    distinct_pairs = subset_owners.group_by(
        ["subset", "owner"], use_threads=False
    ).aggregate([])
    owner_ids, shared_counts = np.unique(
        distinct_pairs["owner"].to_numpy(), return_counts=True
    )
    yield _build_screening_batch(owner=owner_ids, spare=-shared_counts)


def _screen_documents(
    docs: DataFrame, scheme: PartitionScheme
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with digest and set size, and the digests that may have a match."""
    total_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_buckets = max(
        get_shuffle_partitions(docs.sparkSession), total_bytes // _BUCKET_BYTES
    )

    def screen_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _screen_batch(batch, scheme, num_buckets)

    screened = checkpoint(
        docs.selectExpr(
            "CAST(doc_id AS long) AS doc_id", f"{DIGEST_EXPR} AS digest", "text"
        )
        .mapInArrow(screen_partition, _SCREENING_DDL)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(_screen_bucket, _SCREENING_DDL)
        .drop("bucket", "subsets", "owners")
    )
    spare_deltas = (
        screened.filter("digest IS NULL")
        .groupBy("owner")
        .agg(*to_columns("sum(spare) AS change"))
    )
    candidate_digests = (
        screened.filter("n_shingles > 0")
        .groupBy("owner", "digest")
        .agg(*to_columns("min(spare) AS spare", "min(n_shingles) AS size"))
        .join(spare_deltas, "owner", "left")
        .selectExpr("digest", "size", "spare + coalesce(change, 0) AS spare")
        .groupBy("digest")
        .agg(*to_columns("min(spare / size) AS margin"))
        .filter("margin <= 0")
    )
    members = screened.filter("home").select("doc_id", "digest", "n_shingles")
    return members.withColumn("has_words", F.col("n_shingles") > 0), candidate_digests


def _build_candidate_sets(
    docs: DataFrame, candidate_digests: DataFrame, width: int
) -> DataFrame:
    """Return the distinct candidate texts, each with a sketch and a ``set_id``.

    Ids increase with a set's fraction of unique subsets, so originals sort before their variants.
    """
    texts = docs.selectExpr(f"{DIGEST_EXPR} AS digest", "text")
    distinct_texts = texts.groupBy("digest").agg(*to_columns("any_value(text) AS text"))
    return checkpoint(
        with_sketches(
            distinct_texts.join(candidate_digests, "digest"), width
        ).selectExpr(
            *("digest", "text", "sketch"),
            """shiftleft(CAST(511 * (1 + greatest(margin, -1)) AS long), 54)
                   + monotonically_increasing_id() AS set_id""",
        )
    )


def _index(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Build the inverted index: a row per subset (even if empty) and per one-element deletion."""

    def build_index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch["text"]):
                segmented = scheme.split(
                    *shingle_sets(batch["text"][text_slice], scheme.width)
                )
                num_subsets = len(segmented.subsets)
                offsets = segmented.segment_offsets
                segments = np.concatenate(
                    [np.arange(num_subsets), segmented.element_segments]
                )
                keys = segmented.subsets[segments]
                keys[num_subsets:] -= segmented.elements
                entry_indices = group_indices(offsets)[segments]
                skippable_units = 2 * np.diff(offsets) - (segmented.tolerances + 1)
                yield pa.record_batch(
                    {
                        "key": (keys << np.uint64(1)).view(np.int64),
                        "deletion": np.arange(len(keys)) >= num_subsets,
                        "set_id": batch["set_id"][text_slice].take(
                            segmented.texts[entry_indices]
                        ),
                        "band": segmented.bands[entry_indices].astype(np.int8),
                        "skippable": skippable_units[entry_indices].astype(np.int32),
                        "segment": (segments - offsets[entry_indices]).astype(np.int32),
                    }
                )

    return sets.select("set_id", "text").mapInArrow(
        build_index_rows,
        "key long, deletion boolean, set_id long, band byte, skippable int, segment int",
    )


def _filter_shared_entries(index: DataFrame) -> DataFrame:
    """Keep index rows that can match another, adding their posting lists' lengths and min ids."""
    posting_stats = (
        index.groupBy("key")
        .agg(
            *to_columns(
                "count_if(NOT deletion) AS subsets",
                "count_if(deletion) AS deletions",
                "min(if(deletion, NULL, set_id)) AS first_subset",
                "min(if(deletion, set_id, NULL)) AS first_deletion",
            )
        )
        .filter("subsets > 0 AND subsets + deletions > 1")
    )
    return lookup_join(index, posting_stats, "key")


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Return the probes (key, set_id, anchor) left after each set skips its most expensive units.

    A segment's first unit reads the posting list of equal subsets. Its second reads the deletions
    that equal its subset, and the subsets that equal its deletions; deletion lists have odd keys.
    Lists with no smaller id cost nothing. The second unit depends on the first, so if it is the
    cheaper one, both are assigned their mean cost.
    """
    candidate_probes = entries.selectExpr(
        *("set_id", "band", "skippable", "segment"),
        """stack(2,
               key, first_subset, subsets, if(deletion, 2, 1),
               key + 1, if(deletion, NULL, first_deletion), deletions, 2
           ) AS (key, anchor, cost, unit)""",
    ).filter("anchor < set_id")
    segment_window = "PARTITION BY set_id, band, segment"
    return (
        candidate_probes.repartition("set_id")
        .selectExpr(
            "*",
            f"sum(if(unit = 1, cost, 0)) OVER ({segment_window}) AS first",
            f"sum(if(unit = 2, cost, 0)) OVER ({segment_window}) AS second",
        )
        # Skipping the first unit also skips the second, even if the second reads nothing.
        .selectExpr(
            "*",
            "explode(if(unit = 1 AND second = 0, array(1, 2), array(unit))) AS counted_as",
        )
        .selectExpr(
            "*",
            """dense_rank() OVER (PARTITION BY set_id, band ORDER BY
                   if(counted_as = 1, least(2 * first, first + second),
                      greatest(2 * second, first + second)) DESC,
                   segment, counted_as DESC) AS dearness""",
        )
        .filter("dearness > skippable AND counted_as = unit")
        .select("key", "set_id", "anchor")
    )


def _run_similarity_search(
    docs: DataFrame,
    percent: int,
    width: int,
    verify_candidates: Callable[..., DataFrame],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the documents, the candidate sets, and the result of ``verify_candidates`` on them."""
    if not 50 <= percent <= 100:
        raise ValueError("the similarity must be between 50 and 100 percent")
    prepare_workers(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    scheme = PartitionScheme(percent, width)
    members, candidate_digests = _screen_documents(docs, scheme)
    sets = _build_candidate_sets(docs, candidate_digests, width)
    entries = checkpoint(_filter_shared_entries(_index(sets, scheme)))
    postings = entries.selectExpr("key + int(deletion) AS key", "set_id")
    probes = checkpoint(_allocate_probes(entries))
    verified = verify_candidates(probes, postings, sets, percent, width)
    release(entries)
    release(probes)
    return members, sets, verified


def _compute_clusters(docs: DataFrame, percent: int, width: int) -> DataFrame:
    return with_components(*_run_similarity_search(docs, percent, width, link))


def similarity_join(
    docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS
) -> Join:
    """Return all similar pairs, with the same edge-case handling as :func:`similarity_classes`.

    Exact duplicates are counted but never paired. Every link between distinct texts is verified, so
    the cost grows with the number of links. If only the clusters are needed,
    :func:`similarity_classes` is much cheaper.
    """
    members, sets, links = _run_similarity_search(docs, percent, width, every_link)
    set_digests = sets.select("set_id", "digest")
    pairs = lookup_join(
        lookup_join(links, set_digests, "set_id"),
        set_digests.toDF("other", "other_digest"),
        "other",
    ).selectExpr(
        "least(digest, other_digest) AS digest",
        "greatest(digest, other_digest) AS other_digest",
        *("shared", "either"),
    )
    copy_counts = (
        members.filter("has_words")
        .groupBy("digest")
        .agg(*to_columns("count(*) AS copies"))
    )
    directed_edges = pairs.selectExpr(
        "stack(2, digest, other_digest, other_digest, digest) AS (own, digest)"
    )
    link_counts = (
        lookup_join(directed_edges, copy_counts, "digest")
        .selectExpr("own AS digest", "copies")
        .union(copy_counts)
        .groupBy("digest")
        .agg(*to_columns("sum(copies) - 1 AS n_links"))
    )
    clustered = with_components(
        members, sets, connected_components(links.select("set_id", "other"))
    )
    with_link_counts = lookup_join(clustered, link_counts, "digest", how="left").fillna(
        0, "n_links"
    )
    return Join(
        with_link_counts.select(
            "doc_id", "digest", "n_shingles", "component_id", "n_links"
        ),
        pairs,
    )


def similarity_classes(
    docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, ``n_shingles`` and ``component_id`` for each row.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent``. The component id is the smallest doc_id in the connected component, and is
    null only if all its ids are null. Words are split on ASCII whitespace, and A-Z are lowercased.

    A text shorter than ``width`` words has one shingle. Null, empty and blank texts have none and
    are never linked. Duplicate rows each get an output row, other columns are ignored, and empty
    input returns no rows.
    """
    return _compute_clusters(docs, percent, width).select(
        "doc_id", "n_shingles", "component_id"
    )


def find_duplicate_ids(
    docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the doc_ids whose rows all have a smaller id in their cluster.

    Clusters are those of :func:`similarity_classes`. ``docs`` is read once, and only the
    checkpointed ids are left in the shared directory.
    """

    def compute_duplicate_ids() -> DataFrame:
        clusters = _compute_clusters(
            checkpoint(docs.select("doc_id", "text")), percent, width
        )
        max_component_ids = clusters.groupBy("doc_id").agg(
            *to_columns("max(component_id) AS first")
        )
        return checkpoint(max_component_ids.filter("first < doc_id").select("doc_id"))

    return run_with_cleanup(compute_duplicate_ids)


def deduplicate_clusters(
    docs: DataFrame,
    percent: int = 80,
    width: int = SHINGLE_WORDS,
    known_copies: DataFrame | None = None,
) -> DataFrame:
    """Keep one unmodified row per :func:`similarity_classes` cluster: the one with the smallest id.

    Ties between rows with the same id and text are broken by a hash of their other columns. The
    doc_ids in ``known_copies`` are always dropped, for example the output of
    :func:`find_duplicate_ids` from before a cleaning step.
    """
    representatives = _compute_clusters(docs, percent, width).filter("is_first")
    if known_copies is not None:
        representatives = anti_join(representatives, known_copies, "doc_id")
    retained_keys = checkpoint(
        representatives.selectExpr("struct(doc_id, digest) AS key")
    )
    keyed_rows = docs.select(
        F.expr(
            f"struct(CAST(doc_id AS long) AS doc_id, {DIGEST_EXPR} AS digest) AS key"
        ),
        F.struct("*").alias("row"),
    )
    return (
        deduplicate_by_key(keyed_rows)
        .join(retained_keys, "key", "left_semi")
        .select("row.*")
    )
