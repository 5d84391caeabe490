"""Remove repeated runs of lines using content-defined chunking.

A rolling hash over the last few line hashes determines whether a line is a boundary, and a chunk
runs from one boundary to the next, inclusive. Boundaries depend only on nearby lines, so copies of
a passage are chunked the same way wherever they appear. Surrounding text only affects the edges of
a passage, where several independent chunking passes improve the chance of a match.

Chunk hashes identify candidate duplicates. Their lines are then compared byte for byte, once per
line even if it is in several chunks, and a chunk is removed if an earlier one has the same lines.
Blank lines are excluded from matching, and are kept or removed with the preceding line. Only Spark
built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import to_columns
from tillflow.llm.runtime import DOCUMENT_KEY, checkpoint, let, unique_column_name
from tillflow.operators.joins import lookup_join, semi_join
from tillflow.session import release


@dataclass(frozen=True)
class Chunker:
    """Chunks a text in ``cuttings`` passes, each splitting at about ``density`` of its lines.

    Each pass uses a different byte of the rolling hash over ``window`` lines. The first and last
    lines are always boundaries. The defaults suit lines that are whole paragraphs; for short lines,
    a lower density produces fewer, longer chunks.
    """

    window: int = 2
    density: float = 0.75
    cuttings: int = 8

    def __post_init__(self):
        if not (
            1 <= self.window <= 64
            and 0 <= self.density <= 1
            and 1 <= self.cuttings <= 8
        ):
            raise ValueError(
                "expected a window of 1 to 64, a density of 0 to 1, 1 to 8 cuttings"
            )

    def spans(self) -> str:
        """Build SQL for the distinct chunk spans (first, last), given the line ``hashes``."""
        rolling_hash_expr = " ^ ".join(
            f"(shiftleft(coalesce(get(hashes, i - {lag}), 0L), {lag})"
            f" | shiftrightunsigned(coalesce(get(hashes, i - {lag}), 0L), {(64 - lag) % 64}))"
            for lag in range(self.window)
        )
        boundaries_expr = f"""filter(places, i -> i IN (0, size(hashes) - 1)
            OR (shiftright(rolled[i], 8 * cutting) & 255) < {round(256 * self.density)})"""
        # Pack each span into a bigint, because array_distinct takes quadratic time on structs.
        packed_expr = """zip_with(slice(cuts, 1, size(cuts) - 1), slice(cuts, 2, size(cuts)),
            (first, last) -> shiftleft(bigint(last - first), 32) + first)"""
        spans_expr = f"""transform(
            array_distinct(flatten(transform(
                sequence(0, {self.cuttings - 1}), cutting -> {let(boundaries_expr, "cuts", packed_expr)}))),
            span -> struct(int(span % {2**32}) AS first,
                           int(span % {2**32} + shiftright(span, 32)) AS last))"""
        spans_expr = let("sequence(0, size(hashes) - 1)", "places", spans_expr)
        spans_expr = let(
            f"transform(hashes, (hash, i) -> {rolling_hash_expr})", "rolled", spans_expr
        )
        return f"if(size(hashes) < 2, array(), {spans_expr})"

    def chunks(self, text_expr: str) -> str:
        """Build SQL for a text's chunks: first and last non-blank line index, and a hash."""
        chunks_expr = f"""transform({self.spans()}, span -> struct(span.first, span.last,
            xxhash64(transform(sequence(span.first, span.last), i -> hashes[i])) AS hash))"""
        return _bind_line_arrays(
            text_expr,
            let("transform(lines, line -> xxhash64(line))", "hashes", chunks_expr),
        )


def _bind_line_arrays(text_expr: str, body: str) -> str:
    """Bind a text's ``all_lines``, non-blank ``lines`` and their line ``numbers`` in ``body``."""
    line_numbers_expr = (
        r"filter(sequence(0, size(all_lines) - 1), i -> all_lines[i] RLIKE '\\S')"
    )
    body = let(
        line_numbers_expr,
        "numbers",
        let("transform(numbers, i -> all_lines[i])", "lines", body),
    )
    return let(f"split(coalesce({text_expr}, ''), '\\n')", "all_lines", body)


def _with_adjacent_blank_lines(index_expr: str) -> str:
    """Build SQL for one of ``lines`` plus its trailing blanks, and leading blanks for the first."""
    return f"""transform(
        sequence(if({index_expr} = 0, 0, numbers[{index_expr}]),
                 coalesce(get(numbers, {index_expr} + 1), size(all_lines)) - 1),
        i -> all_lines[i])"""


_COLLECT_SPANS_EXPR = "collect_list(struct(first, last)) AS spans"
_SPAN_POSITIONS_EXPR = (
    "array_distinct(flatten(transform(spans, s -> sequence(s.first, s.last))))"
)


def _find_candidate_chunks(
    texts: DataFrame, chunker: Chunker, hash_bits: int
) -> DataFrame:
    """Return each ``document`` with the ``spans`` of chunks whose hash occurs more than once."""
    chunks = checkpoint(
        texts.selectExpr("document", f"inline({chunker.chunks('text')})").withColumn(
            "hash", F.shiftright("hash", 64 - hash_bits)
        )
    )
    repeated_hashes = chunks.groupBy("hash").count().filter("count > 1")
    candidate_chunks = (
        semi_join(chunks, repeated_hashes, "hash").drop("hash").distinct()
    )
    candidates = checkpoint(
        candidate_chunks.groupBy("document").agg(*to_columns(_COLLECT_SPANS_EXPR))
    )
    release(chunks)
    return candidates


def _assign_line_ids(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign an id to each line in a candidate ``document``'s spans. Equal ids mean equal bytes."""
    span_lines_expr = _bind_line_arrays(
        "text", f"transform({_SPAN_POSITIONS_EXPR}, i -> struct(i, lines[i]))"
    )
    lines = checkpoint(
        texts.join(candidates, "document")
        .dropDuplicates(["document"])
        .selectExpr("document", f"inline({span_lines_expr}) AS (place, line)")
        .selectExpr(
            "*",
            "unhex(sha2(line, 256)) AS digest",
            "monotonically_increasing_id() AS id",
        )
    )
    canonical_ids = lines.groupBy("digest").agg(*to_columns("min(id) AS id"))
    canonical_lines = semi_join(lines, canonical_ids, "id").selectExpr(
        "digest", "id model_id", "line model"
    )
    line_ids = checkpoint(
        lookup_join(lines, canonical_lines, "digest")
        .groupBy("document")
        .agg(
            *to_columns(
                "collect_list(struct(place, if(line = model, model_id, id) AS id)) AS named"
            )
        )
    )
    release(lines)
    return line_ids


def _find_duplicate_chunks(
    texts: DataFrame, chunker: Chunker, hash_bits: int
) -> DataFrame:
    """Return each ``document`` with the ``spans`` of chunks that exactly match an earlier chunk.

    A chunk that overlaps its first occurrence, as with three identical lines, is not a duplicate.
    """
    candidates = _find_candidate_chunks(texts, chunker, hash_bits)
    line_ids = _assign_line_ids(texts, candidates)
    gaps_expr = "array_except(sequence(0, array_max(named.place)), named.place)"
    ids_expr = f"array_sort(concat(named, transform({gaps_expr}, place -> struct(place, -1L AS id)))).id"
    contents_expr = """transform(spans, s -> struct(s.first, s.last,
        transform(sequence(s.first, s.last), i -> ids[i]) AS content))"""
    chunks = checkpoint(
        candidates.join(line_ids, "document").selectExpr(
            "document", f"inline({let(ids_expr, 'ids', contents_expr)})"
        )
    )
    sort_key = "struct(document.doc_id IS NULL AS unnamed, document, {} AS line)".format
    first_occurrences = chunks.groupBy("content").agg(
        *to_columns(f"min({sort_key('last')}) AS earliest_end")
    )
    later_occurrences = lookup_join(chunks, first_occurrences, "content").filter(
        f"{sort_key('first')} > earliest_end"
    )
    duplicates = checkpoint(
        later_occurrences.groupBy("document").agg(*to_columns(_COLLECT_SPANS_EXPR))
    )
    for intermediate_df in (candidates, line_ids, chunks):
        release(intermediate_df)
    return duplicates


def remove_repeated_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), hash_bits: int = 64
) -> DataFrame:
    """Remove from ``text`` each chunk of lines that occurred earlier, and add ``removed_lines``.

    Earlier means in a document with a smaller doc_id (nulls last, ties broken by a hash of the
    text) or higher up in the same text. A chunk has at least two non-blank lines, so null, empty
    and single-line texts are unchanged; a full duplicate of any longer text becomes empty. Blank
    lines do not break a run and need not match; they are removed and counted with the preceding
    line.

    Rows with the same id and text are treated as one document and get the same result. Other
    columns pass through, and empty input returns no rows. ``hash_bits`` affects performance only,
    never the result.
    """
    return _strip_duplicate_chunks(docs, chunker, hash_bits, "removed_lines")


def deduplicate_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Like :func:`remove_repeated_chunks`, but add no column and drop rows it leaves empty."""
    count_column = unique_column_name(docs, "_removed")
    cleaned = _strip_duplicate_chunks(docs, chunker, 64, count_column)
    return cleaned.filter(rf"{count_column} = 0 OR text RLIKE '\\S'").drop(count_column)


def restore_original_text(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return each row's doc_id and its text from ``originals``, before any lines were removed.

    An original matches only if it has the same id and contains every line of the text. Unmatched,
    null and blank texts are returned unchanged. If several originals match, each produces a row.
    Other columns are ignored, and empty input returns no rows.
    """
    line_hashes = "transform(split({}, '\\n'), line -> xxhash64(line))".format
    join_condition = rf"""doc_id = original_id AND text <> original AND text RLIKE '\\S'
        AND size(array_except({line_hashes("text")}, {line_hashes("original")})) = 0"""
    original_texts = originals.selectExpr("doc_id AS original_id", "text AS original")
    joined = docs.select("doc_id", "text").join(
        original_texts, F.expr(join_condition), "left"
    )
    return joined.selectExpr("doc_id", "coalesce(original, text) AS text")


def _strip_duplicate_chunks(
    docs: DataFrame, chunker: Chunker, hash_bits: int, count_column: str
) -> DataFrame:
    keyed_rows = docs.select(
        F.expr(DOCUMENT_KEY).alias("document"), F.struct("*").alias("row")
    )
    duplicates = _find_duplicate_chunks(
        docs.selectExpr(f"{DOCUMENT_KEY} AS document", "text"), chunker, hash_bits
    )
    cleaned_expr = let(
        f"""flatten(transform(array_except(sequence(0, size(lines) - 1), {_SPAN_POSITIONS_EXPR}),
                              k -> {_with_adjacent_blank_lines("k")}))""",
        "kept",
        "struct(array_join(kept, '\\n') AS text, bigint(size(all_lines) - size(kept)) AS removed)",
    )
    cleaned_expr = f"if(spans IS NULL, struct(row.text, 0L AS removed), {_bind_line_arrays('row.text', cleaned_expr)})"
    cleaned = keyed_rows.join(duplicates, "document", "left").selectExpr(
        "row", f"inline(array({cleaned_expr}))"
    )
    return cleaned.select(
        *(
            (
                F.col("text")
                if column.lower() == "text"
                else F.col("row")[column].alias(column)
            )
            for column in docs.columns
            if column.lower() != count_column
        ),
        F.col("removed").alias(count_column),
    )
