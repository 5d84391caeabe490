"""Queries that run each corpus operator on a full input table, given a session and data folder."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm import (
    bpe,
    collocations,
    cover_tree,
    jaccard,
    licenses,
    line_chunks,
    minhash,
    mixing,
    packing,
    pii,
    toxicity,
)
from tillflow.session import configure

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Holds out one third of the documents; their labels are never used for training.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 3 = 1"

SECRET_CONFIG_KEY = "spark.tillflow.surrogates.secret"
# Fallback when the secret is not configured. It is public, so only suitable for trial runs.
_DEMO_KEY = "not a secret"


def statement(name: str) -> str:
    """Return the reference DuckDB SQL for the named query. Only a few queries have one."""
    return Path(__file__).with_name(f"{name}.sql").read_text()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return (
        configure(spark).read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")
    )


def default_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the 50,000-token byte-level BPE vocabulary from ``folder`` (default: TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return bpe.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def default_encoder(folder: str | None = None) -> packing.Encoder:
    """Load the same vocabulary as :func:`default_tokenizer` for the ``tokenizers`` library."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return packing.Encoder.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labels in ``folder``, excluding the holdout set."""
    return toxicity.fit(
        docs, read_table(spark, folder, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")
    )


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with surrogates, and list the surrogates used."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, spark.conf.get(SECRET_CONFIG_KEY, _DEMO_KEY))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents")
    return bpe.round_trip(docs, default_tokenizer()).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def line_chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate documents by removing chunks of lines that appeared earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings").selectExpr(
        "vec_id AS id", f"{cover_tree.quantize('embedding', 64)} AS vector"
    )
    return cover_tree.top_k(vectors.filter("id % 20 = 0"), vectors, k=20)


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the first document in its connected component.

    Documents are linked at a Jaccard similarity threshold of 80%.
    """
    return jaccard.similarity_classes(read_table(spark, folder, "documents"))


def jaccard_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`jaccard_classes`, plus the number of other documents each one is linked to."""
    return jaccard.similarity_join(read_table(spark, folder, "documents")).members.drop(
        "digest"
    )


def minhash_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using MinHash LSH banding."""
    return minhash.near_copies(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    mix_plan = mixing.plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mix_plan.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive category."""
    scanned = licenses.scan(read_table(spark, folder, "documents"))
    return scanned.select("doc_id", "category", "licenses")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score(docs, toxicity_model(spark, docs, folder)).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"CAST(score >= {toxicity.THRESHOLD}D AS int) AS predicted",
        "passages",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack similar documents into 1,024-token sequences and return the position of each piece."""
    packed = packing.pack(read_table(spark, folder, "documents"), default_encoder())
    return packed.pieces.select(
        *("doc_id", "start", "length"),
        packed.checksum("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "curve_key"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases with at least 100 occurrences."""
    return collocations.strongest(
        collocations.mine(read_table(spark, folder, "documents")), 2000
    )
