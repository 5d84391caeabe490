"""Tests for content-defined line chunking and deduplication against a sequential reference."""

from collections import Counter
from functools import reduce
from itertools import pairwise
from operator import xor

import pytest
import xxhash

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    random_words,
    with_conflicting_columns,
)
from tillflow.llm import line_chunks
from tillflow.llm.line_chunks import Chunker

# Every line is a chunk boundary, so every repeated pair of lines is removed.
DENSE_CHUNKER = Chunker(density=1)
SPARSE_CHUNKER = Chunker(window=3, density=0.25, cuttings=1)


def reference_chunk_spans(lines: list[str], chunker: Chunker) -> list[tuple[int, int]]:
    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]

    def is_boundary(pos: int, pass_idx: int) -> bool:
        window = enumerate(reversed(hashes[max(0, pos + 1 - chunker.window) : pos + 1]))
        rolling_hash = reduce(
            xor,
            ((value << shift | value >> 64 - shift) % 2**64 for shift, value in window),
        )
        return (
            pos in (0, len(lines) - 1)
            or rolling_hash >> 8 * pass_idx & 255 < 256 * chunker.density
        )

    boundaries_per_pass = (
        [pos for pos in range(len(lines)) if is_boundary(pos, pass_idx)]
        for pass_idx in range(chunker.cuttings)
    )
    return sorted(
        {span for boundaries in boundaries_per_pass for span in pairwise(boundaries)}
    )


def reference_chunk_dedup(texts, chunker: Chunker) -> list[tuple]:
    """Return ``(doc_id, deduplicated text, number of removed lines)`` for each text."""
    earliest_end, results = {}, []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        non_blank = [pos for pos, line in enumerate(lines) if line.strip()]
        bounds = [0, *non_blank[1:], len(lines)]
        contents = [lines[pos] for pos in non_blank]
        for first, last in reference_chunk_spans(contents, chunker):
            chunk = tuple(contents[first : last + 1])
            if (doc_id, first) > earliest_end.setdefault(chunk, (doc_id, last)):
                removed.update(range(bounds[first], bounds[last + 1]))
        remaining_lines = [line for pos, line in enumerate(lines) if pos not in removed]
        results.append((doc_id, "\n".join(remaining_lines), len(removed)))
    return results


def chunks(spark, texts, chunker=Chunker()) -> list[list[tuple]]:
    chunks_df = documents(spark, texts).selectExpr(
        "doc_id", f"{chunker.chunks('text')} AS chunks"
    )
    return [
        sorted(map(tuple, doc_chunks)) for _, doc_chunks in sorted(chunks_df.collect())
    ]


@pytest.mark.parametrize("chunker", [Chunker(), SPARSE_CHUNKER])
def test_chunks_cover_all_lines_and_are_shift_resistant(spark, chance, chunker):
    passage = random_words(chance, 200, 10**9)
    texts = [random_words(chance, prefix_len) + passage for prefix_len in range(8)]
    chunks_by_doc = chunks(spark, map("\n".join, texts), chunker)
    interior_hashes = {
        chunk_hash
        for first, _, chunk_hash in chunks_by_doc[0]
        if first >= chunker.window
    }
    assert len(interior_hashes) > 30
    for lines, doc_chunks in zip(texts, chunks_by_doc):
        assert [chunk[:2] for chunk in doc_chunks] == reference_chunk_spans(
            lines, chunker
        )
        assert len(
            {n for first, last, _ in doc_chunks for n in range(first, last + 1)}
        ) == len(lines)
        assert interior_hashes <= {chunk_hash for *_, chunk_hash in doc_chunks}


@pytest.mark.parametrize(
    ("chunker", "hash_bits"),
    [(Chunker(), 64), (Chunker(), 2), (SPARSE_CHUNKER, 64), (DENSE_CHUNKER, 2)],
)
def test_removes_only_later_duplicates_despite_hash_collisions(
    spark, chance, chunker, hash_bits
):
    passages = [random_words(chance, chance.randrange(2, 25)) for _ in range(6)] + [
        [""] * 9
    ]
    texts = [
        "\n".join(
            line
            for _ in range(4)
            for line in random_words(chance, 3) + chance.choice(passages)
        )
        for _ in range(30)
    ]
    expected = reference_chunk_dedup(texts, chunker)
    assert sum(removed for *_, removed in expected) > 300
    assert reference_chunk_dedup(texts, SPARSE_CHUNKER) != reference_chunk_dedup(
        texts, Chunker()
    ), "the boundaries decide"
    cleaned_df = line_chunks.remove_repeated_chunks(
        documents(spark, texts), chunker, hash_bits
    )
    assert collect_sorted_rows(cleaned_df) == expected


@pytest.mark.parametrize(("chunker", "recall"), [(DENSE_CHUNKER, 1), (Chunker(), 0.95)])
def test_short_duplicate_passages_are_fully_removed_in_any_context(
    spark, chance, chunker, recall
):
    texts = []
    expected = []
    lengths = [*range(1, 7)] * 200
    for length in lengths:
        passage = random_words(chance, length, 10**12)
        for copy_idx in range(3):
            prefix, suffix = (
                random_words(chance, chance.randrange(5), 10**12) for _ in range(2)
            )
            removed = length if copy_idx and length > 1 else 0
            expected.append(
                (len(texts), "\n".join(prefix + passage[removed:] + suffix), removed)
            )
            texts.append("\n".join(prefix + passage + suffix))
    actual = collect_sorted_rows(
        line_chunks.remove_repeated_chunks(documents(spark, texts), chunker)
    )
    assert all(
        row[2] <= max_removed
        for row, (*_, max_removed) in zip(actual, expected, strict=True)
    )
    full_removals = Counter(removed for *_, removed in set(actual) & set(expected))
    assert all(
        full_removals[length] >= recall * 2 * lengths.count(length)
        for length in range(2, 7)
    )


@pytest.mark.parametrize("chunker", [Chunker(), DENSE_CHUNKER])
def test_overlapping_duplicates_keep_first_occurrence(spark, chance, chunker):
    texts = [
        "\n".join(random_words(chance, chance.randrange(1, 30), 25)) for _ in range(60)
    ]
    texts += ["a\na\na\na", "d\nd\nd", "b\nc\nb\nc\nb"]
    cleaned_df = line_chunks.remove_repeated_chunks(documents(spark, texts), chunker)
    assert collect_sorted_rows(cleaned_df) == reference_chunk_dedup(texts, chunker)


def test_blank_lines_do_not_affect_duplicate_detection_or_boundaries(spark, chance):
    lines = random_words(chance, 40, 10**12)
    double_spaced = "\n" + "\n\n".join(lines) + "\n"
    with_excerpt = f"head\n\n{lines[7]}\n \t\n\n{lines[8]}\n\ntail"
    texts = [
        double_spaced,
        double_spaced,
        "\n".join(lines),
        with_excerpt,
        f"{lines[0]}\n\n",
        " \n\n",
    ]
    docs = documents(spark, texts)
    expected = [
        (double_spaced, 0),
        ("", 81),
        ("", 40),
        ("head\n\ntail", 5),
        (texts[4], 0),
        (texts[5], 0),
    ]
    assert collect_sorted_rows(line_chunks.remove_repeated_chunks(docs)) == [
        (doc_id, *result) for doc_id, result in enumerate(expected)
    ]
    chunks_by_doc = chunks(spark, texts)
    assert (
        chunks_by_doc[0] == chunks_by_doc[2]
        and chunks_by_doc[4] == chunks_by_doc[5] == []
    )


def test_handles_edge_case_rows(spark, chance):
    long_text = "\n".join(random_words(chance, 50_000, 10**12))
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "one"),
        (5, "a\nb"),
        (5, "a\nb"),
        (6, "a\nb"),
    ]
    rows += [
        (None, "a\nb"),
        (7, "a\nB"),
        (8, long_text),
        (9, long_text),
        (10, "\n\n"),
        (11, "\n\n"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "removed_lines")
    cleaned_df = line_chunks.remove_repeated_chunks(docs)
    assert_conflicting_columns_preserved(cleaned_df)
    removed_by_id = {6: 2, None: 2, 9: 50_000}
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "removed_lines")
    ) == sort_rows(
        (doc_id, "" if doc_id in removed_by_id else text, removed_by_id.get(doc_id, 0))
        for doc_id, text in rows
    )
    deduped_df = line_chunks.deduplicate_chunks(docs)
    assert deduped_df.columns == docs.columns
    assert collect_by_doc_id(deduped_df, "text") == {
        doc_id: text for doc_id, text in rows if doc_id not in removed_by_id
    }


def test_handles_empty_input(spark):
    assert line_chunks.remove_repeated_chunks(documents(spark, [])).collect() == []


def test_restores_original_text_only_when_lines_were_removed(spark):
    originals_df = documents(
        spark, [(doc_id, "a\nb\nc") for doc_id in (None, 1, 2, 3, 4, 5)]
    )
    texts = {None: "a", 1: "a\nc", 2: "a\nother", 3: "", 4: None, 5: "a\nb\nc", 6: "b"}
    docs = with_conflicting_columns(
        documents(spark, texts.items()), "original", "original_id"
    )
    restored_df = line_chunks.restore_original_text(docs, originals_df)
    assert restored_df.count() == len(texts) and collect_by_doc_id(
        restored_df, "text"
    ) == texts | {1: "a\nb\nc"}
    assert (
        line_chunks.restore_original_text(documents(spark, []), originals_df).collect()
        == []
    )
