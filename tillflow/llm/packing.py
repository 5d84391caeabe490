"""Pack documents into training sequences, placing similar documents next to each other.

Each document's token counts are hashed, projected to a few dimensions and mapped to a Hilbert curve
index. Points that are close on the curve are close in space, so a range sort on this single key
groups similar documents without a nearest-neighbour search. The tokens are then concatenated in
curve order and split into fixed-length sequences, of which only the last may be shorter.

The sort and the running total process one narrow row per document; the tokens stay in a checkpoint.
"""

import json
import os
import zlib
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.functions import to_columns
from tillflow.llm.runtime import make_arrow_udf, checkpoint
from tillflow.llm.words import (
    split_at_token_boundaries,
    gathered,
    mix64,
    counts_to_offsets,
    group_indices,
)
from tillflow.operators.running import (
    CHUNK_COLUMN,
    with_range_chunks,
    with_running_aggregates,
)

_PHRASES_PER_CALL = 256
# Texts are split into phrases at spaces and before these characters.
_PUNCTUATION = ".,\n"
# Each worker caches token ids for the first phrases it sees, up to this many bytes of phrases.
_CACHE_BYTES = 8 * 2**20

# Number of hash buckets in a document's token count vector.
_BUCKETS = 1024
_VECTOR_BATCH_SIZE = 128


class Encoder:
    """Wrapper for a byte-level ``tokenizers`` tokenizer that deduplicates and caches phrases.

    Token ids are stored as little-endian bytes, 16 bits wide if the vocabulary fits.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["rstrip"] or set(token["content"]) & {" ", *_PUNCTUATION}
                for token in added_tokens
            )
        ):
            raise ValueError(
                "expected a byte-level tokenizer whose tokens do not span words"
            )
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token has one character per byte.
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in added_tokens:
            self._sizes[token["id"]] = len(token["content"].encode())
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self.dtype = np.dtype("<u2" if len(self._sizes) <= 2**16 else "<u4")

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return Encoder, (self._definition,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, adding no special tokens. Null texts give empty lists."""
        phrases, text_offsets = split_at_token_boundaries(texts, _PUNCTUATION.encode())
        phrases = phrases.dictionary_encode()
        # Look up cached phrases in the batch's dictionary, which builds the smaller hash table.
        batch_indices = pc.index_in(self._known, phrases.dictionary)
        cache_hits = batch_indices.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(phrases.dictionary)) == 0
        )
        new_phrases = phrases.dictionary.take(cache_misses)
        new_ids = self._encode_phrases(new_phrases)
        ids = pa.concat_arrays(
            [self._known_ids.filter(batch_indices.is_valid()), new_ids]
        )
        if self._known.nbytes + new_phrases.nbytes <= _CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, new_phrases])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        phrase_to_row = np.argsort(np.concatenate([cache_hits, cache_misses]))
        return gathered(ids, phrase_to_row[phrases.indices.to_numpy()], text_offsets)

    def _encode_phrases(self, phrases: pa.StringArray) -> pa.ListArray:
        """Tokenize phrases in batches, then split the ids by phrase using byte offsets."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        batches = batched(phrases.to_numpy(zero_copy_only=False), _PHRASES_PER_CALL)
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.int32)
        byte_offsets = counts_to_offsets(pc.binary_length(phrases).to_numpy())
        token_offsets = np.searchsorted(
            counts_to_offsets(self._sizes[ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _ids(self, phrases: tuple[str, ...]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([list(phrases)], **options)[0].ids


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates.

    Uses the transpose algorithm of Skilling (2004). Consecutive indices are adjacent grid cells.
    """
    axes, levels = coordinates.T.astype(np.int64, order="C"), range(bits - 1, -1, -1)
    for level in levels:
        low_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level & 1) == 1
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    axes ^= np.bitwise_xor.reduce(
        [(axes[-1] >> level & 1) * (2**level - 1) for level in levels]
    )
    keys = np.zeros(len(coordinates), np.int64)
    for level in levels:
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve through ``dimensions`` random projections of hashed token counts."""

    dimensions: int = 6
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.dimensions <= 62:
            raise ValueError("a curve has between 1 and 62 dimensions")

    def points(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Project each document's L2-normalized vector of square-root-scaled token counts.

        Coordinates are approximately normally distributed. Only small integers are summed, so the
        sums are exact and a document's point does not depend on its batch.
        """
        hashes = mix64(
            np.arange(max(ids.max(initial=0) + 1, _BUCKETS), dtype=np.uint64)
            + self._salt
        )
        buckets = (hashes % _BUCKETS).astype(np.int32)[ids]
        sign_bits = (
            mix64(hashes[:_BUCKETS, None])
            >> np.arange(self.dimensions, dtype=np.uint64)
            & 1
        )
        projection = 2 * sign_bits.astype(np.float32) - 1
        points = [np.zeros((0, self.dimensions))]
        for start in range(0, len(offsets) - 1, _VECTOR_BATCH_SIZE):
            batch_offsets = offsets[start : start + _VECTOR_BATCH_SIZE + 1]
            flat_indices = (
                group_indices(batch_offsets) * _BUCKETS
                + buckets[batch_offsets[0] : batch_offsets[-1]]
            )
            counts = np.bincount(
                flat_indices, minlength=(len(batch_offsets) - 1) * _BUCKETS
            )
            vectors = (
                np.sqrt(counts.reshape(-1, _BUCKETS), dtype=np.float32)
                .clip(max=64)
                .round()
            )
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).clip(1))
            points.append(vectors @ projection / norms[:, None])
        return np.concatenate(points)

    @property
    def _salt(self) -> np.uint64:
        return np.uint64(self.seed + 1 << 32)

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        bits = min(62 // self.dimensions, 31)
        # Approximate the normal CDF so that points are spread roughly uniformly over the grid.
        quantiles = (1 + np.tanh(0.85 * self.points(ids, offsets))) / 2
        return hilbert_keys(
            np.minimum(quantiles * 2**bits, 2**bits - 1).astype(np.int64), bits
        )


@dataclass(frozen=True)
class Packing:
    """Packed documents. ``pieces`` has one row per document span within a sequence.

    Each row's ``ids`` holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at
    ``start``, and is placed at ``offset`` in ``sequence_id``. Sequences are numbered in curve order.
    """

    pieces: DataFrame
    sequence_length: int
    dtype: np.dtype

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence with its ``ids``, token count ``n_tokens`` and ``documents``.

        ``documents`` gives the boundaries at which to reset attention. The last sequence is padded
        to full length, unless its length is a power of two and so already hardware-friendly.
        """
        sorted_pieces_expr = (
            "array_sort(collect_list(struct(offset, doc_id, start, length, ids)))"
        )
        unpadded = (
            self.pieces.groupBy("sequence_id")
            .agg(
                *to_columns(
                    "sum(length) AS n_tokens", f"{sorted_pieces_expr} AS pieces"
                )
            )
            .selectExpr(
                *("sequence_id", "n_tokens"),
                "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
                "transform(pieces, p -> struct(p.doc_id, p.start, p.length, p.offset)) documents",
            )
        )
        pad_bytes = F.lit(np.array([pad_id], self.dtype).tobytes())
        padded_ids = F.rpad(
            "ids", self.sequence_length * self.dtype.itemsize, pad_bytes
        )
        is_power_of_two = F.bit_count("n_tokens") == 1
        return unpadded.withColumn(
            "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded_ids)
        )

    def checksum(self, ids_col: str) -> Column:
        """Return the CRC-32 of token ids as little-endian uint32, regardless of storage width."""
        dtype = self.dtype

        def compute_checksums(batch: pa.Array) -> pa.Array:
            uint32_ids = (
                np.frombuffer(id_bytes, dtype).astype("<u4")
                for id_bytes in batch.to_pylist()
            )
            return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

        return make_arrow_udf(
            self.pieces.sparkSession, compute_checksums, "long", None
        )(ids_col)


def _make_encode_udf(
    spark: SparkSession, encoder: Encoder, curve: HilbertCurve, end_id: int
):
    """Build a UDF that tokenizes texts and computes their Hilbert curve keys.

    The encoder is broadcast, since its size depends on the vocabulary and not on the corpus.
    """
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode(texts: pa.Array) -> pa.Array:
        id_lists = broadcast_encoder.value.encode(texts)
        dtype = broadcast_encoder.value.dtype
        ids = id_lists.flatten().to_numpy()
        offsets = counts_to_offsets(id_lists.value_lengths().to_numpy())
        ids_with_eos = np.insert(ids, offsets[1:], end_id).astype(dtype)
        token_counts = np.diff(offsets) + 1
        byte_offsets = (counts_to_offsets(token_counts) * dtype.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)]
        serialized_ids = pa.Array.from_buffers(pa.binary(), len(texts), buffers)
        columns = [
            pa.array(curve.keys(ids, offsets)),
            pa.array(token_counts),
            serialized_ids,
        ]
        return pa.StructArray.from_arrays(columns, ["curve_key", "doc_tokens", "ids"])

    return make_arrow_udf(
        spark, encode, "curve_key long, doc_tokens long, ids binary", None
    )


def pack(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int = 1024,
    end_id: int = 0,
    curve: HilbertCurve = HilbertCurve(),
) -> Packing:
    """Tokenize and pack ``docs`` (doc_id, text), appending ``end_id`` to each document.

    Every token belongs to exactly one piece, and long documents span consecutive sequences. Null
    and empty texts produce only ``end_id``. Every row is a separate document regardless of its id.
    Ties on the curve key are broken by id (nulls first) and then by text hash, so the result does
    not depend on input partitioning; this also lets the range sort spread tied documents across
    tasks. Other columns are ignored, and empty input gives no pieces.
    """
    if sequence_length < 1 or not 0 <= end_id <= np.iinfo(encoder.dtype).max:
        raise ValueError(
            "the sequence length must be positive, and the end id fit among the ids"
        )
    encode_udf = _make_encode_udf(docs.sparkSession, encoder, curve, end_id)
    encoded = checkpoint(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("tie"),
            encode_udf("text").alias("tokens"),
        ).selectExpr(
            "monotonically_increasing_id() AS row", "doc_id", "tie", "tokens.*"
        )
    )
    sort_cols = ["curve_key", "doc_id", "tie", "row"]
    doc_offsets = with_running_aggregates(
        with_range_chunks(encoded.drop("ids"), sort_cols),
        [],
        CHUNK_COLUMN,
        ", ".join(sort_cols),
        sums={"begin": "doc_tokens"},
        include_current=False,
    )
    seq_len = sequence_length
    id_size = encoder.dtype.itemsize
    pieces = (
        encoded.join(doc_offsets.select("row", "begin"), "row")
        .selectExpr(
            "*",
            f"explode(sequence(begin div {seq_len}, (begin + doc_tokens - 1) div {seq_len})) sequence_id",
        )
        .selectExpr("*", f"greatest(sequence_id * {seq_len} - begin, 0) AS start")
        .selectExpr(
            "*",
            f"least((sequence_id + 1) * {seq_len} - begin, doc_tokens) - start AS length",
        )
        .selectExpr(
            *("doc_id", "start", "length", "doc_tokens", "sequence_id"),
            f"(begin + start) % {seq_len} AS offset",
            "curve_key",
            f"substring(ids, int({id_size} * start + 1), int({id_size} * length)) AS ids",
        )
    )
    return Packing(pieces, sequence_length, encoder.dtype)
