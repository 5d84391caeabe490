"""A count-min sketch that identifies keys guaranteed to occur only once in a table.

Each key increments one counter per sketch row, and its estimate is the minimum of those counters.
The sketch never underestimates, so an estimate of one proves that the key is unique. Since only
uniqueness matters, counters saturate at two and the final sketch stores one saturation bit each.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillflow.llm.runtime import make_arrow_udf, prepare_workers
from tillflow.llm.words import mix64

ROWS = 3
# Counters per key in each row. At this ratio, 1 in 600 unique keys is reported as a possible duplicate.
_COUNTERS_PER_KEY = 8
# Number of counters aggregated by one task.
_STRIPE_SIZE = 2**16
# Number of keys a task pre-aggregates at once. A hot key is shuffled at most twice per flush.
_KEYS_PER_FLUSH = 2**20


def _get_counter_indices(keys: np.ndarray, width: int) -> np.ndarray:
    """Return each key's counter index for every row of the sketch."""
    rows = np.arange(ROWS, dtype=np.uint64)[:, None]
    hashes = mix64(keys.view(np.uint64) + mix64(rows + np.uint64(1)))
    return (rows * np.uint64(width) + hashes % np.uint64(width)).astype(np.int64)


def _build_increments(keys: np.ndarray, width: int) -> pa.RecordBatch:
    """Return the counters to increment per stripe. Counters hit more than once are listed twice."""
    indices, counts = np.unique(_get_counter_indices(keys, width), return_counts=True)
    stripe_ids, offsets = np.divmod(indices.repeat(np.minimum(counts, 2)), _STRIPE_SIZE)
    stripes, starts = np.unique(stripe_ids, return_index=True)
    packed_offsets = [
        chunk.tobytes() for chunk in np.split(offsets.astype(np.uint16), starts[1:])
    ]
    return pa.record_batch(
        {"stripe": stripes, "cells": pa.array(packed_offsets, pa.binary())}
    )


def _merge_increments(packs: pa.Table) -> pa.Table:
    offsets = np.frombuffer(b"".join(packs["cells"].to_pylist()), np.uint16)
    saturated = np.packbits(
        np.bincount(offsets, minlength=_STRIPE_SIZE) > 1, bitorder="little"
    )
    return pa.table({"stripe": packs["stripe"][:1], "full": [saturated.tobytes()]})


@dataclass(frozen=True)
class CountMin:
    """A sketch with ``ROWS`` rows of ``width`` counters. ``full`` is a bitmap of saturated counters."""

    width: int
    full: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_col: str, max_bytes: int) -> "CountMin":
        """Build a sketch from a column of non-null longs, sized by row count up to ``max_bytes``.

        A table too large for that limit saturates most counters, so fewer keys are proven unique.
        If it would saturate all of them, counting is skipped and a saturated sketch is returned.
        """
        prepare_workers(df.sparkSession)
        row_count = df.count()
        width = max(1, min(_COUNTERS_PER_KEY * row_count, 8 * max_bytes // ROWS))
        if row_count > _COUNTERS_PER_KEY * width:
            return cls(1, np.array([255], np.uint8))

        def generate_increments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in filter(len, batches):
                buffer.append(batch[key_col].to_numpy())
                if sum(map(len, buffer)) >= _KEYS_PER_FLUSH:
                    yield _build_increments(np.concatenate(buffer), width)
                    buffer = []
            if buffer:
                yield _build_increments(np.concatenate(buffer), width)

        stripes = (
            df.select(key_col)
            .mapInArrow(generate_increments, "stripe long, cells binary")
            .groupBy("stripe")
            .applyInArrow(_merge_increments, "stripe long, full binary")
        )
        saturated = np.zeros(
            (ROWS * width // _STRIPE_SIZE + 1, _STRIPE_SIZE // 8), np.uint8
        )
        for stripe, bits in stripes.collect():
            saturated[stripe] = np.frombuffer(bits, np.uint8)
        return cls(width, saturated.ravel()[: (ROWS * width + 7) // 8])

    def estimates(self, keys: np.ndarray) -> np.ndarray:
        """Return 1 for unique keys and 2 for possible duplicates. Valid only for counted keys."""
        indices = _get_counter_indices(keys, self.width)
        return 1 + (self.full[indices >> 3] >> (indices & 7) & 1).min(axis=0)

    def proves_alone(self, df: DataFrame) -> Callable[[str], Column]:
        """Return a UDF that is true for keys with an estimate of one, and false for null keys."""
        broadcast_sketch = df.sparkSession.sparkContext.broadcast(self)

        def is_unique(keys: pa.Array) -> pa.Array:
            unique_mask = (
                broadcast_sketch.value.estimates(keys.fill_null(0).to_numpy()) == 1
            )
            return pa.array(
                unique_mask & keys.is_valid().to_numpy(zero_copy_only=False)
            )

        return make_arrow_udf(df.sparkSession, is_unique, "boolean", None)
