"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

N-grams of word ids are counted exactly in quotient filters, one set per text block. The filters are
merged per shard, so even a phrase that makes up a third of the corpus needs one counter per block.

A phrase cannot be more frequent than its parts (the Apriori property). Bigrams are therefore counted
only for frequent words, and longer n-grams only if a size-bounded bitmap indicates that all of their
bigrams may be frequent.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.functions import to_columns
from tillflow.llm.quotient_filter import Counts, Permutation, QuotientFilter
from tillflow.llm.runtime import checkpoint
from tillflow.llm.word_ids import BROADCAST_BYTES, find_frequent_words, encode_word_ids
from tillflow.llm.words import mix64
from tillflow.operators.joins import lookup_join
from tillflow.operators.running import with_row_number
from tillflow.session import release

# Use decimals because products of counts overflow 64 bits on a large corpus.
SCORE_EXPR = "(CAST(a AS decimal(38)) * n * 1000) div (CAST(l AS decimal(38)) * r)"

_FILTER_SCHEMA = pa.schema(
    {"size": pa.int64(), "lane": pa.int64()}
    | {
        name: pa.int64() if field_type is int else pa.binary()
        for name, field_type in QuotientFilter.__annotations__.items()
    }
)


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding and broadcast limits for n-gram counting.

    Each task merges about ``entries`` n-grams and splits them into at most 2 ** ``fan_out`` filters.
    A larger corpus uses more merge rounds, which avoids creating many tiny filters.
    ``broadcast_bytes`` caps the broadcast size of both the vocabulary and the bigram bitmap.
    """

    entries: int = 2**21
    fan_out: int = 8
    broadcast_bytes: int = BROADCAST_BYTES


def _hash_pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Hash each pair of word ids. The hash determines the pair's bit in the bitmap."""
    return mix64(mix64(left_ids.astype(np.uint64)) + right_ids.astype(np.uint64)) >> 1


@dataclass(frozen=True)
class _NgramCounter:
    """Counts n-grams in sharded quotient filters and merges the partial counts.

    Filters sharded on fewer than ``shard_bits`` bits get a ``lane`` salt for the remaining bits.
    """

    id_bits: int
    shard_bits: int
    fan_out: int
    min_count: int

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(2**self.id_bits - 1)

    def count_block(
        self, stream: pa.Buffer, sizes: range, pairs: np.ndarray
    ) -> pa.RecordBatch:
        """Count n-grams of the given ``sizes`` whose bigrams are all set in the ``pairs`` bitmap."""
        ids = np.frombuffer(stream, self.dtype)
        hashes = _hash_pairs(ids[:-1], ids[1:])
        is_candidate = (pairs[(hashes >> 6) % len(pairs)] >> (hashes & 63) & 1).astype(
            bool
        )
        is_candidate &= (ids[:-1] != 0) & (ids[1:] != 0)
        starts, filters, salt = np.flatnonzero(is_candidate), [], int(hashes.sum())
        for size in range(2, sizes.stop):
            starts = starts[is_candidate[starts + size - 2]]
            if size in sizes:
                keys = Permutation(size, self.id_bits).keys(
                    [ids[starts + n] for n in range(size)]
                )
                filters += self._cut(Counts.of(keys), size, salt, 0)
        return pa.RecordBatch.from_pylist(filters, _FILTER_SCHEMA)

    def merge_and_cut(self, filters: pa.Table) -> pa.Table:
        group_values = (
            filters[name][0].as_py() for name in ("size", "lane", "shard_bits")
        )
        return pa.Table.from_pylist(
            self._cut(self._merged(filters), *group_values), _FILTER_SCHEMA
        )

    def merge_and_select(self, filters: pa.Table) -> pa.Table:
        size, (keys, counts) = filters["size"][0].as_py(), self._merged(filters)
        is_frequent = counts >= self.min_count
        ids = Permutation(size, self.id_bits).ids(keys[:, is_frequent])
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * size
        hashes = _hash_pairs(ids[:, 0], ids[:, 1]).astype(np.int64)
        id_lists = pa.ListArray.from_arrays(offsets, ids.ravel())
        return pa.table({"ids": id_lists, "a": counts[is_frequent], "mark": hashes})

    def _merged(self, filters: pa.Table) -> Counts:
        widths = Permutation(filters["size"][0].as_py(), self.id_bits).widths
        rows = filters.select(QuotientFilter._fields).to_pylist()
        return Counts.merged([QuotientFilter(**row).entries(widths) for row in rows])

    def _cut(
        self, counts: Counts, size: int, salt: int, current_bits: int
    ) -> list[dict]:
        next_bits = min(current_bits + self.fan_out, self.shard_bits)
        group_fields = {"size": size, "lane": salt % 2 ** (self.shard_bits - next_bits)}
        shards = QuotientFilter.shards_of(
            counts, Permutation(size, self.id_bits).widths, next_bits
        )
        return [group_fields | shard._asdict() for shard in shards]


def _count_ngrams(
    streams: DataFrame, counter: _NgramCounter, sizes: range, pairs: np.ndarray
) -> DataFrame:
    broadcast_bitmap = streams.sparkSession.sparkContext.broadcast(pairs)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream in (stream for batch in batches for stream in batch["ids"]):
            yield counter.count_block(stream.as_buffer(), sizes, broadcast_bitmap.value)

    schema = from_arrow_schema(_FILTER_SCHEMA)
    group_cols = ("size", "shard", "lane")
    filters = streams.mapInArrow(count_partition, schema)
    for _ in range(counter.fan_out, counter.shard_bits, counter.fan_out):
        filters = filters.groupBy(*group_cols).applyInArrow(
            lambda f: counter.merge_and_cut(f), schema
        )
    return checkpoint(
        filters.groupBy(*group_cols).applyInArrow(
            lambda shard: counter.merge_and_select(shard),
            "ids array<long>, a long, mark long",
        )
    )


def _build_pair_bitmap(pairs: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a bitmap with one bit set per bigram.

    Too many bigrams saturate the bitmap, which only causes more candidate phrases to be counted.
    """
    bitmap = np.zeros(max(1, min(pairs.count(), max_bytes // 32)), np.uint64)
    grouped = pairs.groupBy(
        *to_columns(f"shiftright(mark, 6) % {len(bitmap)} AS place")
    )
    bitmasks = grouped.agg(
        *to_columns("bit_or(shiftleft(1L, int(mark & 63))) AS word")
    ).toArrow()
    bitmap[bitmasks["place"].to_numpy()] = bitmasks["word"].to_numpy().view(np.uint64)
    return bitmap


def _find_frequent_ngrams(
    docs: DataFrame,
    vocabulary: DataFrame,
    min_count: int,
    max_words: int,
    sharding: ShardingConfig,
) -> DataFrame:
    """Return the word ``ids`` and count ``a`` of each frequent n-gram."""
    vocab_size, token_count = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    shard_bits = (token_count // sharding.entries).bit_length()
    id_bits = max(vocab_size.bit_length(), shard_bits, 1)
    counter = _NgramCounter(id_bits, shard_bits, sharding.fan_out, min_count)
    streams = encode_word_ids(docs, vocabulary, counter.dtype, sharding.broadcast_bytes)
    count_ngrams = partial(_count_ngrams, streams, counter)
    bigrams = count_ngrams(range(2, 3), ~np.zeros(1, np.uint64))
    longer_ngrams = count_ngrams(
        range(3, max_words + 1), _build_pair_bitmap(bigrams, sharding.broadcast_bytes)
    )
    release(streams)
    return bigrams.union(longer_ngrams).drop("mark")


def _drop_subsumed_ngrams(ngrams: DataFrame, percent: int) -> DataFrame:
    """Drop n-grams contained in a longer n-gram that has at least ``percent`` percent of their count.

    Checking one-word extensions is enough, as they are at least as frequent as any longer extension.
    """
    sub_ngrams = ngrams.where("size(ids) > 2").selectExpr(
        "explode(array(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids)))) AS ids",
        "a",
    )
    max_extension_counts = sub_ngrams.groupBy("ids").agg(
        *to_columns("max(a) AS longer")
    )
    joined = ngrams.join(max_extension_counts, "ids", "left")
    return joined.where(f"longer IS NULL OR 100 * longer < {percent:d} * a").drop(
        "longer"
    )


def _decode_ngrams(ngrams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    words = ngrams.selectExpr("*", "posexplode(ids) AS (place, id)")
    return (
        lookup_join(words, vocabulary.drop("count"), "id")
        .groupBy("ids", "a", "lang", "n")
        .agg(
            *to_columns(
                "array_join(array_sort(collect_list(struct(place, word))).word, ' ') phrase"
            )
        )
    )


def mine(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    contained_percent: int = 100,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return each ``phrase`` of 2 to ``max_words`` words seen at least ``min_count`` times in a ``lang``.

    ``a`` is the phrase count, including overlaps, and ``n`` is the language's total word count. For a
    two-way split of the phrase, ``l`` and ``r`` are the counts of the left and right parts. ``score``
    is exactly floor(1000 a n / (l r)) for the lowest-scoring split, with ties going to the first. A
    phrase is dropped if a longer frequent phrase containing it has at least ``contained_percent``
    percent of its count.

    A to Z are lowercased, words are split on spaces and tabs, and phrases end at a line break or any
    of ``.,;:!?``. Null text is treated as empty and a null language as ``und``. Texts are not
    truncated and rows are not deduplicated. Other columns are ignored, and empty input returns no
    phrases. ``sharding`` affects only performance, not the result.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("a phrase has two words or more, and occurs at least once")
    vocabulary = find_frequent_words(docs, min_count)
    ngrams = _find_frequent_ngrams(docs, vocabulary, min_count, max_words, sharding)
    counts = ngrams.union(vocabulary.selectExpr("array(id)", "count"))
    splits = (
        _decode_ngrams(_drop_subsumed_ngrams(ngrams, contained_percent), vocabulary)
        .selectExpr("*", "explode(sequence(1, size(ids) - 1)) AS k")
        .selectExpr(
            "*", "slice(ids, 1, k) AS head", "slice(ids, k + 1, size(ids)) AS rest"
        )
    )
    for join_key, count_col in (("head", "l"), ("rest", "r")):
        splits = lookup_join(splits, counts.toDF(join_key, count_col), join_key)
    return (
        splits.groupBy("lang", "phrase", "a", "n")
        .agg(*to_columns(f"min(struct({SCORE_EXPR} AS score, k, l, r)) AS cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def strongest(phrases: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` phrases per language by score, count and text, with a 1-based ``rank``.

    Ranking uses a single distributed sort, so no language has to fit in one task.
    """
    numbered = with_row_number(
        checkpoint(phrases), ["lang", "-score", "-a", "phrase"], "place"
    )
    lang_offsets = numbered.groupBy("lang").agg(*to_columns("min(place) AS first"))
    ranked = lookup_join(numbered, lang_offsets, "lang").selectExpr(
        "lang", "place - first + 1 AS rank", *phrases.drop("lang").columns
    )
    return ranked.where(f"rank <= {top_n:d}")
