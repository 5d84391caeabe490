"""Key-to-partition index for a growing table, so a stream can avoid scanning its full history.

The index is a small set of sorted Parquet runs, compacted LSM-style like a binary counter: each
append is merged with the runs for the trailing one bits into the run for the next zero bit. After
n appends there are at most log2(n) + 1 runs, and a write never modifies an active run.

A lookup reads only the pages near its keys. The keys are reduced to a bounded number of ranges and
pushed down to Parquet as filters: ranges of adjacent keys are pruned with min/max statistics, and
isolated keys, such as a single old invoice, are also checked against the Bloom filters.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillflow.files import Location
from tillflow.functions import to_columns
from tillflow.operators.rows import top_n_per_key
from tillflow.session import cached
from tillflow.sources.tables import scan, create_writer

_ENTRY_SCHEMA = {"key": "string", "part": "string", "run": "int"}

# A full rebuild writes to this run, which is too high for later compactions to reach.
_BASE_RUN = 48

_FILE_KEYS, _GROUP_KEYS = 2**22, 2**14
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": _GROUP_KEYS,
    "parquet.page.row.count.limit": 1024,
    "parquet.enable.dictionary#key": "false",
    "parquet.bloom.filter.enabled#key": "true",
    "parquet.bloom.filter.expected.ndv#key": _GROUP_KEYS,
    "parquet.bloom.filter.fpp#key": 0.001,
}

# Keys of each kind are grouped by the longest prefix that stays within the range limit.
_PREFIX_LENGTHS = (*range(1, 10), 11, 14, 2**30)
_MAX_RANGES_PER_KIND = 64


def compute_key_ranges(keys_df: DataFrame) -> list[tuple[bytes, bytes]]:
    """Return a bounded number of (min, max) ranges that together cover every ``key``."""
    ranges_df = (
        keys_df.selectExpr("key", f"explode(array{_PREFIX_LENGTHS}) AS length")
        .groupBy("length", *to_columns("left(key, 1) AS kind", "left(key, length)"))
        .agg(*to_columns("binary(min(key)) AS low", "binary(max(key)) AS high"))
    )
    candidates = defaultdict(list)
    for row in top_n_per_key(
        ranges_df, ["length", "kind"], "low", _MAX_RANGES_PER_KIND + 1
    ).collect():
        candidates[row.length, row.kind].append((bytes(row.low), bytes(row.high)))
    ranges_by_kind = {
        kind: ranges
        for (_, kind), ranges in sorted(candidates.items())
        if len(ranges) <= _MAX_RANGES_PER_KIND
    }
    return sorted(
        key_range for ranges in ranges_by_kind.values() for key_range in ranges
    )


def _to_sql_literal(key: bytes) -> str:
    return f"string(X'{key.hex()}')"


@dataclass(frozen=True)
class KeyIndex:
    """An index of (``key``, ``part``) entries. A false positive only costs an extra read.

    The first character of a key is its kind. Ranges are computed per kind, so scattered keys of
    one kind do not widen the ranges of another.
    """

    spark: SparkSession
    path: str

    def add(self, entries_df: DataFrame) -> None:
        append_count = self._additions() + 1
        run_id = (append_count & -append_count).bit_length() - 1
        self._write(
            entries_df.select("key", "part").union(self._runs(range(run_id))),
            run_id,
            append_count,
        )

    def replace(self, entries_df: DataFrame) -> None:
        self._write(entries_df.select("key", "part"), _BASE_RUN, 2**_BASE_RUN)

    def parts_with(self, keys_df: DataFrame) -> list[str]:
        """Return the partitions that contain any ``key`` in ``keys_df``."""
        append_count = self._additions()
        lookup_df = keys_df.select("key").distinct()
        if not (ranges := append_count and compute_key_ranges(lookup_df)):
            return []
        entries_df = self._runs(
            run_id
            for run_id in range(append_count.bit_length())
            if append_count >> run_id & 1
        )
        point_filters = [
            f"key = {_to_sql_literal(low)}" for low, high in ranges if low == high
        ]
        range_filters = [
            f"key >= {_to_sql_literal(low)} AND key <= {_to_sql_literal(high)}"
            for low, high in ranges
            if low != high
        ]
        # Scan separately: Bloom filters cannot prune once an equality is ORed with a range.
        scans = (
            entries_df.filter(" OR ".join(filters))
            for filters in (point_filters, range_filters)
            if filters
        )
        matched_df = reduce(DataFrame.union, scans).join(lookup_df, "key")
        return sorted(
            partition for (partition,) in matched_df.select("part").distinct().collect()
        )

    def _write(self, entries_df: DataFrame, run_id: int, append_count: int) -> None:
        with cached(entries_df.distinct()) as distinct_df:
            partitioned_df = distinct_df.repartitionByRange(
                distinct_df.count() // _FILE_KEYS + 1, "key"
            )
            writer = create_writer(
                partitioned_df.sortWithinPartitions("key"), "overwrite"
            ).options(**_PARQUET_OPTIONS)
            writer.parquet(f"{self.path}/run={run_id}")
        self._counter.write_text(f"{append_count}\n")

    def _runs(self, run_ids: Iterable[int]) -> DataFrame:
        return scan(
            self.spark,
            self.path,
            _ENTRY_SCHEMA,
            [f"run={run_id}" for run_id in run_ids],
        ).drop("run")

    @property
    def _counter(self) -> Location:
        return Location(self.spark, f"{self.path}/_additions")

    def _additions(self) -> int:
        """Return the append counter, whose set bits identify the active runs.

        If the counter file is truncated, all committed runs are treated as active.
        """
        if (counter_text := self._counter.read_text()).endswith("\n"):
            return int(counter_text)
        markers = Location(self.spark, self.path).matching("run=*/_SUCCESS")
        return sum(
            2 ** int(marker.rpartition("=")[2].partition("/")[0]) for marker in markers
        )
