"""Test that key index lookups return every match and keep I/O low as history grows."""

import random

import pytest
from tests.rows import make_df, line
from tillflow.plans.events import build_raw_rows
from tillflow.sources.invoice_index import build_index_entries, sought_keys
from tillflow.sources.key_index import KeyIndex, compute_key_ranges

KEY_PART_SCHEMA = {"key": "string", "part": "string"}


def pairs(spark, keys, part=""):
    return make_df(
        spark, KEY_PART_SCHEMA, [{"key": key, "part": str(part)} for key in keys]
    )


def test_outlier_and_random_keys_do_not_widen_other_key_ranges(spark):
    rng = random.Random(5)
    keys = ["i100007", *(f"i{number}" for number in range(900_000, 903_000))]
    keys += [f"o{rng.getrandbits(64):x}" for _ in range(500)] + ["t'달\\"]
    key_ranges = compute_key_ranges(pairs(spark, keys))
    assert all(
        any(low <= key.encode() <= high for low, high in key_ranges) for key in keys
    )
    assert {(b"i100007", b"i100007"), (b"i900000", b"i900099")} <= set(key_ranges)
    assert len(key_ranges) < 64


def test_added_keys_survive_compaction_and_missing_counter_file(spark, tmp_path):
    index = KeyIndex(spark, str(tmp_path))
    assert index.parts_with(pairs(spark, ["a"])) == []
    index.add(pairs(spark, ["all", "dropped"], "before"))
    index.replace(pairs(spark, ["all"], "base"))
    for partition in range(7):
        index.add(pairs(spark, ["all", f"only {partition}"], partition))
        if partition == 3:
            (tmp_path / "_additions").unlink()
    assert index.parts_with(pairs(spark, ["all"])) == [*"0123456", "base"]
    assert index.parts_with(pairs(spark, ["only 2", "only 6", "only", "dropped"])) == [
        "2",
        "6",
    ]


def test_file_count_and_bytes_read_stay_bounded_over_fifty_batches(spark, tmp_path):
    session = spark.newSession()
    # Disable vectored reads, which bypass the file system's bytesRead counter.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    file_system_class = getattr(
        spark.sparkContext._jvm, "org.apache.hadoop.fs.FileSystem"
    )
    index = KeyIndex(session, str(tmp_path))
    batch_size = 20_000

    def make_batch(batch_id: int):
        """Build a batch of two-line invoices, some of them cancellations.

        A fifth of the rows have no event ID. Every batch also repeats the first row of batch 0.
        """
        ids_df = session.range(
            batch_id * batch_size, (batch_id + 1) * batch_size, 1, 2
        ).union(session.range(1))
        return build_raw_rows(
            ids_df.selectExpr(
                "concat(if(id % 14 < 2, 'C', ''), 1000000 + id DIV 2) AS invoice_no",
                "if(id % 5 = 0, NULL, concat(invoice_no, '-', id % 2)) AS event_id",
                "timestamp_seconds(1760000000 + id) AS invoice_timestamp",
                *(
                    f"'x' AS {name}"
                    for name in ("stock_code", "category", "customer_id")
                ),
                *(f"'x' AS {name}" for name in ("event_type", "description")),
            )
        )

    def measure_lookup_bytes(batch_id: int) -> int:
        storage_stats = file_system_class.getGlobalStorageStatistics().get("file")
        bytes_before = storage_stats.getLong("bytesRead")
        assert index.parts_with(sought_keys(make_batch(batch_id))) == ["0"]
        return storage_stats.getLong("bytesRead") - bytes_before

    file_counts, bytes_read = [], {}
    for batch_id in range(50):
        # The index has three active runs at each of these batches.
        if batch_id in (7, 25, 49):
            bytes_read[batch_id] = measure_lookup_bytes(batch_id)
        new_rows_df = make_batch(batch_id).filter(
            f"{batch_id} = 0 OR invoice_no <> 'C1000000'"
        )
        index.add(build_index_entries(new_rows_df, str(batch_id)))
        file_counts.append(len(list(tmp_path.rglob("*.parquet"))))
    bytes_stored = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert max(file_counts) == 6
    # The history grows sevenfold. Most bytes read come from refilling the buffer after each seek.
    assert bytes_read[49] < 1.5 * bytes_read[7] and bytes_read[49] < bytes_stored / 8
