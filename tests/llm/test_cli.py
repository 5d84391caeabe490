"""CLI tests for the corpus jobs. All texts, email addresses and chat turns are synthetic."""

import os

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import collect_by_doc_id
from tillflow.llm import cli
from tillflow.llm.queries import SECRET_CONFIG_KEY

NOTICE = "one line\nand another\nAll rights reserved."
DOCUMENTS = [
    (1, NOTICE, "web"),
    (2, NOTICE, "web"),
    (3, "write to kim@example.com", "a=b"),
]


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, rows, schema) -> str:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path, table):
    docs_path = table("docs", DOCUMENTS, "doc_id long, text string, source string")

    def run_job(job, *options, input_path=docs_path):
        cli.main(
            [job, "--input", input_path, "--output", str(tmp_path / job), *options]
        )
        return spark.read.parquet(str(tmp_path / job))

    return run_job


def test_jobs_that_add_columns(run, tokenizer):
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    token_ids = collect_by_doc_id(run("tokenize", "--ranks", ranks_path), "token_ids")
    assert (
        b"".join(tokenizer.tokens[token_id] for token_id in token_ids[1]).decode()
        == NOTICE
    )
    fingerprints = collect_by_doc_id(run("fingerprint"), "fingerprint")
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]
    assert collect_by_doc_id(run("scan-licenses"), "category") == {
        1: "proprietary",
        2: "proprietary",
        3: None,
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("fingerprint")


def test_jobs_that_drop_documents(run, table):
    assert collect_by_doc_id(run("drop-near-copies"), "source") == {1: "web", 3: "a=b"}
    deduped_texts = collect_by_doc_id(run("drop-repeated-lines"), "text")
    assert deduped_texts[1] == NOTICE != deduped_texts.get(2)
    mixed_df = run("mix-sources", "--weights", "a=b=1")
    assert [row.doc_id for row in mixed_df.collect()] == [3, 3, 3]
    labels_path = table("labels", [], "doc_id long, toxic int")
    assert run("drop-toxic", "--labels", labels_path, "--threshold", "0.4").isEmpty()


def test_pii_replacement_requires_secret(spark, run):
    with pytest.raises(SystemExit, match=SECRET_CONFIG_KEY):
        run("replace-personal-data")
    spark.conf.set(SECRET_CONFIG_KEY, "test key")
    try:
        text = collect_by_doc_id(run("replace-personal-data"), "text")[3]
    finally:
        spark.conf.unset(SECRET_CONFIG_KEY)
    assert "@" in text and "kim@example" not in text


def test_chat_formatting_and_vector_search_jobs(run, table):
    turns = [(7, 1, "user", "ping"), (7, 2, "assistant", "pong")]
    turns_path = table(
        "turns", turns, "conv_id long, turn long, role string, text string"
    )
    (conversation,) = run("format-chats", input_path=turns_path).collect()
    assert conversation.formatted.index("ping") < conversation.formatted.index("pong")

    data_path = table(
        "data", [(1, [1, 0]), (2, [0, 1]), (3, [2, 2])], "id long, vector array<long>"
    )
    queries_path = table("asked", [(9, [3, -1])], "id long, vector array<long>")
    neighbours_df = run(
        "search-vectors", "--queries", queries_path, "--k", "2", input_path=data_path
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [(9, 1, 3, 4), (9, 2, 1, 3)]
