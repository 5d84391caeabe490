"""Skew-tolerant joins between a large table and a lookup table with one or a few rows per key.

Spark's skew join optimisation splits a hot key across tasks only if both sides of the join come
directly from a shuffle. An aggregate is already partitioned by its key and is not shuffled again,
so a plain join with it sends all rows of a hot key to one task. A null-safe join partitions on
different expressions, which enables the split at the cost of one extra shuffle of the smaller
side. Spark still decides by size whether to broadcast instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import to_columns, all_not_null

# Bloom filter size in 64-bit words, independent of the number of keys.
_BITMAP_WORDS = 2**18


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Add the columns of ``lookup_df`` to rows with a matching key. Null keys never match."""
    return join_null_safe(df, lookup_df.filter(all_not_null(*keys)), keys, how)


def semi_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(*keys), *keys, how="left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is not in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(*keys), *keys, how="left_anti")


def with_bloom_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a flag that is true wherever the key may be in ``lookup_df``, without shuffling ``df``.

    Uses a fixed-size broadcast Bloom filter, so there are no false negatives but some false
    positives: about 25% with five million lookup keys.
    """
    word_index = f"pmod(shiftright(xxhash64({key}), 6), {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap = lookup_df.groupBy(*to_columns(f"{word_index} AS _word")).agg(
        *to_columns(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        F.broadcast(bitmap), F.expr(f"{word_index} = _word"), "left"
    ).selectExpr(*df.columns, f"coalesce(_bits & {bit_mask}, 0) <> 0 AS {output_col}")


def filter_new_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not yet in the much larger ``existing_df``.

    Keys in ``df`` must be unique. A direct anti join would shuffle all existing keys. If the new
    keys are under the broadcast threshold, Spark pushes this semi join below the distinct and only
    scans the existing ones. Otherwise the distinct runs first and deduplicates hot keys before the
    shuffle.
    """
    matched_keys = (
        existing_df.select(key).distinct().join(df.select(key), key, "left_semi")
    )
    return df.join(matched_keys, key, "left_anti")
