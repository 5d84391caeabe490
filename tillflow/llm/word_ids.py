"""Encode a corpus as sequences of word ids for phrase counting.

Each batch of texts becomes a block, whose words are encoded with a block-local dictionary. The
dictionaries provide the word counts, and only their entries are looked up in the vocabulary: on the
workers if it is small enough to broadcast, and otherwise with a join. Either way this avoids skew,
since even a word that makes up a third of the corpus needs only one entry per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.functions import to_columns
from tillflow.llm.runtime import checkpoint, prepare_workers
from tillflow.llm.words import byte_mask, counts_to_offsets, split_on_delimiters
from tillflow.operators.joins import lookup_join
from tillflow.operators.running import with_row_number
from tillflow.session import release

# Phrases never span these characters.
DELIMITERS = b".,;:!?\n\v\f\r"

BROADCAST_BYTES = 64 * 2**20

# A block has one row per distinct word, plus one row holding its encoded text in ``codes``.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "lang": pa.string(),
        "word": pa.string(),
        "code": pa.int32(),
        "count": pa.int64(),
        "codes": pa.binary(),
    }
)


def _words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words and their positions, leaving a gap before each text and at delimiters."""
    words = split_on_delimiters(texts, b"\t" + DELIMITERS)
    word_bytes = words.data[~byte_mask(words.data, b" \t" + DELIMITERS)]
    offsets = counts_to_offsets(words.ends - words.starts).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    is_segment_start = np.zeros(len(offsets), bool)
    is_segment_start[words.offsets] = True
    is_segment_start[
        np.searchsorted(words.starts, np.flatnonzero(byte_mask(words.data, DELIMITERS)))
    ] = True
    positions = np.cumsum(1 + is_segment_start[:-1]) - 1
    return pa.Array.from_buffers(pa.string(), len(positions), buffers), positions


def _make_block_batch(block: int, size: int, **columns) -> pa.RecordBatch:
    columns["block"] = np.full(size, block)
    arrays = [
        columns.get(field.name, pa.nulls(size, field.type)) for field in _BLOCK_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_BLOCK_SCHEMA)


def _block(batch: pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
    """Dictionary-encode a batch and return (dictionary, codes). Code 0 separates text segments."""
    dictionaries, code_arrays, next_code = [], [], 1
    for lang in pc.unique(batch["lang"]):
        words, positions = _words(batch["text"].filter(pc.equal(batch["lang"], lang)))
        encoded = words.dictionary_encode()
        indices = encoded.indices.to_numpy()
        size = len(encoded.dictionary)
        code_arrays.append(np.zeros(positions.max(initial=0) + 2, np.int32))
        code_arrays[-1][positions] = next_code + indices
        columns = {
            "lang": pa.repeat(lang, size),
            "word": encoded.dictionary,
            "code": np.arange(next_code, next_code + size, dtype=np.int32),
            "count": np.bincount(indices, minlength=size),
        }
        dictionaries.append(pa.table(columns))
        next_code += size
    return pa.concat_tables(dictionaries), np.concatenate(code_arrays)


def _select_texts(docs: DataFrame) -> DataFrame:
    prepare_workers(docs.sparkSession)
    return docs.selectExpr("coalesce(lang, 'und') AS lang", "text")


def _tokenize_blocks(docs: DataFrame, with_codes: bool) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, batch in enumerate(
            filter(len, batches), TaskContext.get().partitionId() << 32
        ):
            dictionary, codes = _block(batch)
            for chunk in dictionary.to_batches():
                yield _make_block_batch(
                    block, len(chunk), **dict(zip(chunk.column_names, chunk.columns))
                )
            if with_codes:
                yield _make_block_batch(block, 1, codes=[codes.tobytes()])

    return _select_texts(docs).mapInArrow(
        tokenize_partition, from_arrow_schema(_BLOCK_SCHEMA)
    )


def find_frequent_words(docs: DataFrame, min_count: int) -> DataFrame:
    """Return frequent words per ``lang`` with ``count``, 1-based ``id`` and language total ``n``."""
    grouped_words = _tokenize_blocks(docs, with_codes=False).groupBy("lang", "word")
    word_counts = checkpoint(grouped_words.agg(*to_columns("sum(count) AS count")))
    lang_totals = word_counts.groupBy("lang").agg(*to_columns("sum(count) AS n"))
    frequent_words = lookup_join(
        word_counts.where(f"count >= {min_count:d}"), lang_totals, "lang"
    )
    vocabulary = with_row_number(frequent_words, ["lang", "word"], "id")
    release(word_counts)
    return vocabulary


def encode_word_ids(
    docs: DataFrame,
    vocabulary: DataFrame,
    dtype: np.dtype,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each block's word ``ids`` as bytes, with 0 for rare words and segment boundaries."""
    join_keys = ["lang", "word"]

    def map_codes_to_ids(codes: np.ndarray, id_mapping: pa.Table) -> pa.Table:
        id_by_code = np.zeros(codes.max() + 1, dtype)
        id_by_code[id_mapping["code"].to_numpy()] = id_mapping["id"].to_numpy()
        return pa.table({"ids": [id_by_code[codes].tobytes()]})

    vocab_bytes = vocabulary.selectExpr(
        "coalesce(sum(octet_length(lang || word) + 16), 0)"
    ).first()[0]
    if vocab_bytes <= broadcast_bytes:
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
            vocabulary.select(*join_keys, "id").toArrow()
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dictionary, codes in map(_block, filter(len, batches)):
                id_mapping = dictionary.join(
                    broadcast_vocab.value,
                    join_keys,
                    join_type="inner",
                    use_threads=False,
                )
                yield from map_codes_to_ids(codes, id_mapping).to_batches()

        return checkpoint(
            _select_texts(docs).mapInArrow(encode_partition, "ids binary")
        )

    def encode_cogroup(block_codes: pa.Table, id_mapping: pa.Table) -> pa.Table:
        return map_codes_to_ids(
            np.frombuffer(block_codes["codes"][0].as_buffer(), np.int32), id_mapping
        )

    blocks = checkpoint(_tokenize_blocks(docs, with_codes=True))
    id_mapping_df = checkpoint(
        blocks.join(vocabulary, join_keys).select("block", "code", "id")
    )
    grouped_codes = (
        blocks.where("codes IS NOT NULL").select("block", "codes").groupBy("block")
    )
    encoded_df = grouped_codes.cogroup(id_mapping_df.groupBy("block")).applyInArrow(
        encode_cogroup, "ids binary"
    )
    result_df = checkpoint(encoded_df)
    release(blocks)
    release(id_mapping_df)
    return result_df
