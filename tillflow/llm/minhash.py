"""MinHash signatures and near-duplicate detection using locality-sensitive hashing (LSH) bands.

A signature holds the minimum of a text's 32-bit shingle hashes under each of many affine
permutations. Two texts have the same minimum with probability equal to their Jaccard similarity.
Only the low 16 bits of each minimum are stored, which halves the size and adds a 1 in 65,536 chance
of a collision.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tillflow.functions import to_columns
from tillflow.llm.linking import DIGEST_EXPR, link, with_components, with_sketches
from tillflow.llm.runtime import make_arrow_udf, checkpoint
from tillflow.llm.words import SHINGLE_WORDS, mix64, shingles
from tillflow.operators.joins import lookup_join
from tillflow.session import release

_VALUE_BYTES = 2


@dataclass(frozen=True)
class MinHash:
    permutations: int = 128
    width: int = SHINGLE_WORDS
    seed: int = 0

    def signatures(self, texts: pa.Array) -> pa.BinaryArray:
        hashes, offsets = shingles(texts, self.width)
        hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(hashes32)
        seed_hash = mix64(np.array([self.seed + 1], np.uint64))
        coefficients = mix64(seed_hash + np.arange(self.permutations, dtype=np.uint64))
        min_hashes = np.full((self.permutations, len(texts)), 0xFFFFFFFF, np.uint32)
        for row, (multiplier, increment) in zip(
            min_hashes, coefficients.view(np.uint32).reshape(-1, 2)
        ):
            np.multiply(hashes32, multiplier | 1, out=permuted)
            permuted += increment
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return pa.array(
            [row.tobytes() for row in min_hashes.T.astype(">u2", order="C")],
            pa.binary(),
        )

    def of(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the MinHash signature of a text column as a binary column."""
        return make_arrow_udf(spark, self.signatures, "binary")(text)

    def likeness(self, left: str, right: str) -> str:
        """Return SQL that estimates Jaccard similarity as the fraction of matching values."""
        matches_expr = f"""filter(sequence(1, {self.permutations * _VALUE_BYTES}, {_VALUE_BYTES}),
            at -> substring({left}, at, {_VALUE_BYTES}) = substring({right}, at, {_VALUE_BYTES}))"""
        return f"size({matches_expr}) / {self.permutations}"


def with_fingerprints(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Add the MinHash signature of the full ``text`` as ``fingerprint``, without a shuffle.

    Texts with equal shingle sets have equal signatures; null, empty and blank texts get one with
    all bits set. Every row is kept. Other columns pass through, except that an existing
    ``fingerprint`` is replaced. Empty input gives empty output.
    """
    return docs.withColumn("fingerprint", scheme.of(docs.sparkSession, "text"))


def _find_shared_bands(
    signatures: DataFrame, scheme: MinHash, band_values: int
) -> DataFrame:
    """Return (set_id, key, length) for bands shared by multiple texts; ``length`` counts them."""
    band_bytes = band_values * _VALUE_BYTES
    bands = signatures.selectExpr(
        "set_id",
        f"""explode(transform(sequence(0, {scheme.permutations // band_values - 1}), band ->
                xxhash64(band, substring(fingerprint, band * {band_bytes} + 1, {band_bytes})))) AS key""",
    )
    band_counts = bands.groupBy("key").agg(*to_columns("count(*) AS length"))
    return lookup_join(bands, band_counts.filter("length > 1"), "key")


def _assign_ids_by_band_frequency(
    shared_bands: DataFrame, signatures: DataFrame, num_bands: int
) -> DataFrame:
    """Return (digest, set_id, keys) for texts that share bands; frequent bands give smaller ids.

    An edit removes a text from some of its group's long posting lists, so the least edited text
    gets the smallest id. It becomes the anchor and connects variants that are too dissimilar to
    match each other directly.
    """
    frequency_expr = f"least(CAST(16 * sum(log2(length)) / {num_bands} AS long), 511)"
    return (
        shared_bands.groupBy("set_id")
        .agg(
            *to_columns("collect_list(key) AS keys", f"{frequency_expr} AS commonness")
        )
        .join(signatures.select("set_id", "digest"), "set_id")
        .selectExpr(
            "digest", "shiftleft(511 - commonness, 54) + set_id AS set_id", "keys"
        )
    )


def near_copies(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    percent: int = 80,
    band_values: int = 6,
) -> DataFrame:
    """Return each row's doc_id and ``component_id``, the smallest id in its near-duplicate cluster.

    Texts that match on a full band of ``band_values`` values are candidates, and are linked if
    their exact Jaccard similarity is at least ``percent``, so there are no false positives. With
    the defaults, the false negative rate is 1 in 600 at exactly 80% similarity and 1 in 8 million
    at 90%. Null, empty and blank texts are never linked. Duplicate rows are preserved, other
    columns are ignored, and empty input gives empty output.
    """
    if not 1 <= band_values <= scheme.permutations:
        raise ValueError(
            "a band must have between one value and all of a fingerprint's"
        )
    docs = docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "text", f"{DIGEST_EXPR} AS digest"
    )
    fingerprinted = checkpoint(
        with_fingerprints(docs, scheme).selectExpr(
            "doc_id",
            "digest",
            "fingerprint",
            r"coalesce(text RLIKE '[^\\x20\\x09-\\x0D]', false) AS has_words",
        )
    )
    doc_digests = checkpoint(fingerprinted.drop("fingerprint"))
    signatures = checkpoint(
        fingerprinted.filter("has_words")
        .dropDuplicates(["digest"])
        .selectExpr("digest", "fingerprint", "monotonically_increasing_id() AS set_id")
    )
    release(fingerprinted)
    shared_bands = _find_shared_bands(signatures, scheme, band_values)
    candidates = checkpoint(
        _assign_ids_by_band_frequency(
            shared_bands, signatures, scheme.permutations // band_values
        )
    )
    release(signatures)
    texts = (
        docs.drop("doc_id")
        .dropDuplicates(["digest"])
        .join(candidates.drop("keys"), "digest")
    )
    texts = checkpoint(with_sketches(texts, scheme.width))
    postings = candidates.selectExpr("explode(keys) AS key", "set_id")
    anchors = postings.groupBy("key").agg(*to_columns("min(set_id) AS anchor"))
    probes = checkpoint(lookup_join(postings, anchors, "key").filter("anchor < set_id"))
    clusters = link(probes, postings, texts, percent, scheme.width)
    return with_components(doc_digests, texts, clusters).select(
        "doc_id", "component_id"
    )
