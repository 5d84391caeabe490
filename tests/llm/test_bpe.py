"""Tests for prefix-table BPE, using tiktoken as the reference implementation."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tillflow.llm import bpe

EDGE_CASE_CHARS = " \n\t\r\x0b\x1c\x85\xa0 　'stelvmdrAé中🙂́²٣19!.\x00"
TEXTS_STRATEGY = st.lists(
    st.text(EDGE_CASE_CHARS, max_size=40) | st.text(st.characters(max_codepoint=0x2FFF))
)


def build_tiktoken_encoding(tokenizer):
    ranks = tokenizer.ranks
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected(tokenizer):
    return build_tiktoken_encoding(tokenizer).encode_ordinary


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS_STRATEGY)
def test_encode_matches_tiktoken_and_round_trips(tokenizer, expected, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encode_matches_tiktoken_with_alternate_vocabulary(chance):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokenizer = bpe.Tokenizer.from_file(path)
    texts = [
        b"".join(chance.choices(tokenizer.tokens, k=30)).decode(errors="ignore")
        for _ in range(300)
    ]
    reference_encode = build_tiktoken_encoding(tokenizer).encode_ordinary
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_encode(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_encode_handles_unreachable_tokens_and_shuffled_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
    )
    rng.shuffle(multibyte_tokens)
    tokens = [bytes([byte]) for byte in range(256)] + multibyte_tokens
    tokenizer = bpe.Tokenizer({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(200)]
    reference_encode = build_tiktoken_encoding(tokenizer).encode_ordinary
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_prefix_table_updates_are_exact_and_edits_are_local(
    tokenizer, expected, chance
):
    data, table = b"", bpe.PrefixTable(tokenizer)
    for _ in range(200):
        suffix = bytes(chance.choices(b"aehinrst", k=20))
        table.append(suffix)
        data += suffix
    assert table.ids() == expected(data.decode())
    for _ in range(100):
        start = chance.randrange(len(data))
        stop = min(len(data), start + chance.randrange(4))
        replacement = b"the"[: chance.randrange(4)]
        assert table.replace(start, stop, replacement) < 50
        data = data[:start] + replacement + data[stop:]
        assert table.ids() == expected(data.decode())


def test_edge_case_rows_round_trip_without_truncation(spark, tokenizer, expected):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 30_000,
        "one two\n" * 100_000,
        "same",
        "same",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids")
    result_df = bpe.round_trip(docs, tokenizer)
    assert_conflicting_columns_preserved(result_df)
    assert {
        row.doc_id: (row.token_ids, row.decoded) for row in result_df.collect()
    } == {
        doc_id: (expected(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }
    assert bpe.encode(documents(spark, []), tokenizer).collect() == []


def test_decode_skips_invalid_token_ids(spark, tokenizer):
    rows = [(0, None), (1, []), (2, [64, None, -5, 10**6, 65])]
    ids_df = documents(spark, rows, "doc_id long, token_ids array<int>")
    assert collect_by_doc_id(bpe.decode(ids_df, tokenizer), "decoded") == {
        0: b"",
        1: b"",
        2: b"ab",
    }


def test_reencode_updates_token_ids_of_edited_texts(spark, tokenizer, expected):
    versions = [
        ("a cat sat  here", "a catfish sat here"),
        ("go go", "go go go"),
        ("x", None),
    ]
    rows = [(doc_id, new, expected(old)) for doc_id, (old, new) in enumerate(versions)]
    rows.append((3, "new", None))
    docs = documents(spark, rows, "doc_id long, text string, token_ids array<int>")
    assert collect_by_doc_id(bpe.reencode(docs, tokenizer), "token_ids") == {
        doc_id: expected(text or "") for doc_id, text, _ in rows
    }
