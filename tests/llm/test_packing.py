"""Test Hilbert curve ordering and check packed sequences against the reference tokenizer."""

import os
import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, random_words, with_conflicting_columns
from tillflow.llm import packing, queries

ENCODER = queries.default_encoder()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
)

EDGE_CASE_FRAGMENTS = (
    *" \t\n\r\x00\xa0 a7é'.🙂달",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
)


def ids_of(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_deduplicated_phrase_encoding_matches_full_text_encoding(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        packing.Encoder.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2), (7, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_order_groups_documents_by_topic(spark, chance):
    words = sorted(
        word[1:]
        for word in REFERENCE_TOKENIZER.get_vocab()
        if word[0] == "Ġ" and word.isalpha()
    )
    topics = [chance.sample(words, 40) for _ in range(10)]
    texts = [" ".join(chance.choices(topics[n % 10], k=300)) for n in range(400)]
    pieces = packing.pack(documents(spark, texts), ENCODER).pieces.filter("start = 0")
    ordered_rows = (
        pieces.orderBy("sequence_id", "offset").select("doc_id", "curve_key").collect()
    )
    assert [row.curve_key for row in ordered_rows] == sorted(
        row.curve_key for row in ordered_rows
    )
    # In a random order, only about 10% of adjacent documents would share a topic.
    assert sum(
        a.doc_id % 10 == b.doc_id % 10 for a, b in pairwise(ordered_rows)
    ) > 0.8 * len(texts)


@pytest.mark.parametrize("length", [7, 64])
def test_edge_case_rows_round_trip_through_packing(spark, chance, length):
    rows = [(1, None), (2, ""), (3, "same"), (3, "same"), (None, "é🙂 <|endoftext|>")]
    rows += [
        (4, " ".join(random_words(chance, 20_000))),
        *((n, "a copy") for n in range(5, 50)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "offset", "tokens")
    packed = packing.pack(docs, ENCODER, length)
    sequences = packed.sequences(pad_id=9).orderBy("sequence_id").collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {length}

    unpacked = []
    for row in sequences:
        ids = np.frombuffer(row.ids, packed.dtype).tolist()
        padding = 0 if row.n_tokens.bit_count() == 1 else length - row.n_tokens
        assert ids[row.n_tokens :] == [9] * padding
        for doc_id, start, size, offset in row.documents:
            unpacked += [(doc_id, [])] * (start == 0)
            assert (unpacked[-1][0], len(unpacked[-1][1])) == (doc_id, start)
            unpacked[-1][1].extend(ids[offset : offset + size])
    expected = [(doc_id, [*ids_of(text), 0]) for doc_id, text in rows]
    assert sorted(unpacked, key=str) == sorted(expected, key=str)
    assert collect_sorted_rows(
        packing.pack(docs.coalesce(1), ENCODER, length).pieces
    ) == collect_sorted_rows(packed.pieces)


@pytest.mark.parametrize(
    ("texts", "stored"), [([], []), (["a b"], [8]), (["a b c"], [4])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, texts, stored):
    sequences = packing.pack(documents(spark, texts), ENCODER, 8).sequences().collect()
    assert [len(row.ids) // 2 for row in sequences] == stored


def test_packed_sequences_cover_every_token_once_without_gaps(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 0], "<u4") for row in rows
    }
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for piece in (
        queries.packed_sequences(spark, folder)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_offsets[piece.sequence_id],
        )
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_offsets[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert set(list(sequence_offsets.values())[:-1]) == {1024}
