"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a SparkSession, the output of the previous stage, and the input data directory.
All stages but the last return the ``documents`` columns and keep ``n_chars`` up to date.

Every stage filters only the documents passed to it, never truncates long texts, and returns an
empty result for empty input. Extra columns pass through all stages but the last, which drops them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import bpe, jaccard, line_chunks, mixing, toxicity
from tillflow.llm.queries import (
    SOURCE_WEIGHTS,
    default_tokenizer,
    read_table,
    toxicity_model,
)
from tillflow.llm.runtime import checkpoint
from tillflow.session import release, run_with_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on ``sf_dir`` labels. Keep null and empty texts."""
    return toxicity.filter_out_toxic(docs, toxicity_model(spark, docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first. Drop a document only if this leaves it blank."""
    deduped_df = line_chunks.deduplicate_chunks(docs)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Blank texts are kept.

    Line deduplication lowers the similarity between a near-duplicate and its original, so the
    documents are also compared using their original text from ``sf_dir``.
    """
    restored_df = line_chunks.restore_original_text(
        docs, read_table(spark, sf_dir, "documents")
    )
    return jaccard.deduplicate_clusters(
        docs, known_copies=jaccard.find_duplicate_ids(restored_df)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Blank texts are dropped."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token ids. A null text yields no tokens."""
    encoded_df = bpe.encode(
        docs.select("doc_id", "source", "text"), default_tokenizer()
    )
    return encoded_df.selectExpr(
        "doc_id", "source", "CAST(size(token_ids) AS long) AS n_tokens", "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet.

    After each checkpoint, the stage's input and intermediate tables are released. The shared
    directory therefore holds at most one stage's files, and only the token ids at the end.
    """

    def run_and_checkpoint(
        stage: Callable[..., DataFrame], docs: DataFrame
    ) -> DataFrame:
        return checkpoint(stage(spark, docs, sf_dir))

    docs = source_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs, docs = docs, run_with_cleanup(run_and_checkpoint, stage, docs)
        if previous_docs is not source_docs:
            release(previous_docs)
    return docs
