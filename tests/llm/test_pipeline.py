"""Test the corpus pipeline stages, running each on the previous stage's output."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.corpora import (
    brute_force_clusters,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tillflow.llm import queries
from tillflow.llm.runtime import checkpoint
from tillflow.session import create_scratch_folder


def collect_outputs(spark, docs, folder) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint(stage(spark, results[-1], folder)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_transforms_its_input(spark, data_dir, tokenizer):
    folder = f"{data_dir}/sf0.01"
    results = collect_outputs(
        spark, queries.read_table(spark, folder, "documents"), folder
    )
    raw, non_toxic, trimmed, deduped, mixed = (
        collect_by_doc_id(df, "text") for df in results[:-1]
    )

    labels = collect_by_doc_id(queries.read_table(spark, folder, "labels"), "toxic")
    dropped_by_label = Counter(
        labels.get(doc_id) for doc_id in raw.keys() - non_toxic.keys()
    )
    assert dropped_by_label[1] > 25 and dropped_by_label[0] <= 3
    assert non_toxic.items() <= raw.items()
    assert (
        0.85 * len(non_toxic) < len(trimmed.items() & non_toxic.items()) < len(trimmed)
    )
    assert results[2].where("n_chars <> length(text)").isEmpty()
    cluster_ids = set(brute_force_clusters(trimmed).values())
    raw_cluster_ids = set(
        brute_force_clusters({key: raw[key] for key in trimmed}).values()
    )
    assert (
        deduped.keys() == cluster_ids & raw_cluster_ids
        and deduped.keys() < cluster_ids < trimmed.keys()
    )
    assert mixed.items() < deduped.items()

    encoded = results[-1].collect()
    doc_counts = Counter(row.doc_id for row in encoded)
    assert doc_counts == Counter(row.doc_id for row in results[-2].collect())
    assert 1 < max(doc_counts.values()) <= 3
    for row in encoded:
        decoded = b"".join(tokenizer.tokens[token] for token in row.token_ids)
        assert decoded.decode() == mixed[row.doc_id]


def test_run_cleans_up_intermediate_checkpoints(spark, data_dir):
    scratch_root = Path(
        create_scratch_folder(spark, "test").removeprefix("file:")
    ).parent
    existing_dirs = set(scratch_root.glob("tillflow-step-*"))
    encoded = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    (output_dir,) = set(scratch_root.glob("tillflow-step-*")) - existing_dirs
    assert all(output_dir.name in file for file in encoded.inputFiles())
    assert encoded.where("n_tokens > 0").count() > 100


EDGE_CASE_ROWS = [
    (None, "a b\nc", None, None, None),
    (1, None, "en", "s", 0),
    (2, "", "en", "s", 0),
]
EDGE_CASE_ROWS += [(3, "long text\n" * 50_000, "en", "s", 500_000)] * 2


@pytest.mark.parametrize(("rows", "kept"), [([], set()), (EDGE_CASE_ROWS, {None, 3})])
def test_handles_empty_input_and_edge_case_rows(spark, data_dir, rows, kept):
    docs = with_conflicting_columns(
        documents(spark, rows, queries.TABLES["documents"]), "score"
    )
    assert (
        set(
            collect_by_doc_id(
                collect_outputs(spark, docs, f"{data_dir}/sf0.001")[-1], "n_tokens"
            )
        )
        == kept
    )


@pytest.mark.parametrize(
    "query", [queries.pii_surrogates, queries.line_chunk_dedup, queries.source_mix]
)
def test_query_plans_avoid_python_udfs_and_cross_joins(
    spark, data_dir, query, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    assert checkpoint(query(spark, f"{data_dir}/sf0.001")).count() == 200
    forbidden_nodes = (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    )
    assert not [node for node in forbidden_nodes for plan in plans if node in plan]
