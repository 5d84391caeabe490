"""Test corpus queries against their SQL equivalents or plain Python reference implementations."""

import os
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import sort_rows, collect_sorted_rows
from tillflow.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        *(queries.pii_surrogates, queries.bpe_round_trip, queries.line_chunk_dedup),
        *(queries.jaccard_classes, queries.minhash_near_copies, queries.source_mix),
        *(queries.license_scan, queries.toxicity_scores, queries.packed_sequences),
    ],
)
def test_returns_one_row_per_document_when_columns_are_missing(spark, tmp_path, query):
    df = spark.range(3).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    for name in ("documents", "labels"):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert sorted(row.doc_id for row in query(spark, str(tmp_path)).collect()) == [
        0,
        1,
        2,
    ]


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for row in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        ids = reference_tokenizer.encode(row["text"], add_special_tokens=False).ids
        digests = (
            sha256(text.encode()) for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append(
            (row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, folder)) == sort_rows(
        expected
    )
