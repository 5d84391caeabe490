"""Run one corpus operator on a Parquet table and write a new one. Fails if the output exists."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillflow.llm import (
    bpe,
    chat,
    collocations,
    cover_tree,
    jaccard,
    licenses,
    line_chunks,
    minhash,
    mixing,
    packing,
    pii,
    prefix_trie,
    toxicity,
)
from tillflow.llm.queries import SECRET_CONFIG_KEY
from tillflow.session import build_session


def replace_personal_data(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace names, addresses, numbers and secrets with surrogate values."""
    secret_key = docs.sparkSession.conf.get(SECRET_CONFIG_KEY, None)
    if not secret_key:
        raise SystemExit(
            f"set {SECRET_CONFIG_KEY}: with a known key, guessed values can be confirmed"
        )
    return pii.replace_personal_data(docs, secret_key)


def tokenize(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode(docs, bpe.Tokenizer.from_file(options.ranks))


def drop_repeated_lines(docs: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    return line_chunks.deduplicate_chunks(docs)


def drop_near_copies(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return jaccard.deduplicate_clusters(docs, options.percent)


def drop_toxic(docs: DataFrame, options: Namespace) -> DataFrame:
    """Train a classifier on the labelled documents and drop all documents it scores as toxic."""
    model = toxicity.fit(docs, docs.sparkSession.read.parquet(options.labels))
    return toxicity.filter_out_toxic(docs, model, options.threshold)


def fingerprint(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add the MinHash signature of each text."""
    return minhash.with_fingerprints(docs)


def scan_licenses(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add the licenses detected in each text and their most restrictive category."""
    return licenses.scan(docs)


def mix_sources(docs: DataFrame, options: Namespace) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return mixing.mix_documents(docs, dict(options.weights), share=options.share)


def format_chats(turns: DataFrame, options: Namespace) -> DataFrame:
    """Format (conv_id, turn, role, parts or text) rows as training texts with loss masks."""
    with_parts = turns if "parts" in turns.columns else chat.with_text_parts(turns)
    return chat.format_conversations(with_parts)


def search_vectors(data: DataFrame, options: Namespace) -> DataFrame:
    """Find the top-k (id, integer vector) rows by inner product for each query."""
    return cover_tree.top_k(
        data.sparkSession.read.parquet(options.queries), data, options.k
    )


def pack_sequences(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack similar ones into fixed-length training sequences."""
    encoder = packing.Encoder.from_file(options.tokenizer)
    return packing.pack(docs, encoder, options.length, options.end_id).sequences(
        options.end_id
    )


def share_prefixes(turns: DataFrame, options: Namespace) -> DataFrame:
    """Build a prefix trie from (conv_id, turn, role, text) rows, storing each shared turn once."""
    return prefix_trie.build(turns).with_turns(turns)


def mine_phrases(docs: DataFrame, options: Namespace) -> DataFrame:
    """List the frequent phrases of each language with their collocation scores."""
    return collocations.mine(docs, options.min_count, options.longest)


def weight(pair: str) -> tuple[str, float]:
    source, value = pair.rsplit("=", 1)
    return source, float(value)


# Maps each job to its CLI options. Options without a default are required.
JOBS = {
    replace_personal_data: {},
    tokenize: {"ranks": {"help": "file of base64 tokens and their ranks"}},
    drop_repeated_lines: {},
    drop_near_copies: {
        "percent": {"type": int, "default": 80, "help": "least similarity"}
    },
    drop_toxic: {
        "labels": {"help": "Parquet table of doc_id and toxic"},
        "threshold": {
            "type": float,
            "default": toxicity.THRESHOLD,
            "help": "least score to drop",
        },
    },
    fingerprint: {},
    scan_licenses: {},
    mix_sources: {
        "weights": {
            "type": weight,
            "nargs": "+",
            "help": "source=weight; other sources get none",
        },
        "share": {
            "type": float,
            "default": 1.0,
            "help": "words of the mix per word of the input",
        },
    },
    format_chats: {},
    search_vectors: {
        "queries": {"help": "Parquet table of id and vector"},
        "k": {"type": int, "default": 20, "help": "results per query"},
    },
    pack_sequences: {
        "tokenizer": {"help": "JSON file of a byte-level tokenizer"},
        "length": {"type": int, "default": 1024, "help": "tokens per sequence"},
        "end-id": {
            "type": int,
            "default": 0,
            "help": "id that ends a document, and pads",
        },
    },
    share_prefixes: {},
    mine_phrases: {
        "min-count": {
            "type": int,
            "default": 100,
            "help": "least occurrences of a phrase",
        },
        "longest": {"type": int, "default": 5, "help": "most words of a phrase"},
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in JOBS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        subparser.add_argument("--output", required=True, help="folder to create")
        for option, settings in options.items():
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    input_df = build_session(f"tillflow {options.job.__name__}").read.parquet(
        options.input
    )
    options.job(input_df, options).write.parquet(options.output)
