"""Line-by-line parsing of invoice CSV files, so that a malformed line does not affect others.

Spark's CSV reader repairs stray quotes and cannot return a rejected line with the rejection
reason, so lines are read as text and parsed here. It also needs one task per file for multiline
records, whereas this module reads their lines like any others and then merges them.
"""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions import to_columns
from tillflow.functions.parsing import full_match
from tillflow.operators.rows import with_column_once
from tillflow.operators.running import with_running_aggregates
from tillflow.schemas import LINE_FIELDS
from tillflow.session import materialize, materialized

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep matching time linear on very long fields.
_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^,"]*+)'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LINE_FIELDS) - 1}}}"

# Lines of a multiline record: the first ends inside quotes, a continuation starts and ends inside
# quotes, and the last starts inside quotes and terminates the record.
_MULTILINE_START_PATTERN = f'(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}'
_MULTILINE_CONTINUATION_PATTERN = (
    f'{_QUOTED_TEXT_PATTERN}(?:",{_MULTILINE_START_PATTERN})?'
)
_MULTILINE_END_PATTERN = f'{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+'

_CONTENT_EXPR = r"regexp_replace(csv_text, r'^\uFEFF|\r\z', '')"

_FIELDS_EXPR = f"""CASE
    WHEN content = '{HEADER}' THEN NULL
    WHEN NOT contains(content, '"') THEN split(content, ',')
    WHEN {full_match("content", _RECORD_PATTERN)} THEN transform(
        regexp_extract_all(concat(content, ','), r'({_FIELD_PATTERN}),', 1),
        field -> if(
            startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field
        )
    )
END"""

_POSITION_EXPR = """struct(
    _metadata.file_path, _metadata.file_block_start, _metadata.file_block_length,
    monotonically_increasing_id() AS line
)"""

# Spark encodes the file name as a URL path, where "+" is literal and must not decode to a space.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"

# By default, a file stream ignores files modified over a week before the newest file it has seen.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_LINE_KIND_EXPR = f"""CASE
    WHEN size(fields) = {len(LINE_FIELDS)} THEN 'record'
    WHEN content = '{HEADER}' THEN 'header'
    WHEN content = '' THEN 'blank'
    ELSE 'malformed'
END"""


def split_lines(text_lines_df: DataFrame) -> DataFrame:
    """Add each line's ``kind`` (record, header, blank or malformed) and parsed string fields."""
    content_df = with_column_once(text_lines_df, _CONTENT_EXPR, "content")
    classified_df = with_column_once(content_df, _FIELDS_EXPR, "fields").selectExpr(
        "*", f"{_LINE_KIND_EXPR} AS kind"
    )
    field_exprs = (
        f"if(kind = 'record', nullif(get(fields, {index}), ''), NULL) AS {name}"
        for index, name in enumerate(LINE_FIELDS)
    )
    return classified_df.selectExpr(*text_lines_df.columns, "kind", *field_exprs)


def extract_records(text_lines_df: DataFrame) -> DataFrame:
    """Return only the well-formed records, parsed into their eight string fields."""
    return split_lines(text_lines_df).filter("kind = 'record'").drop("kind", "csv_text")


def invoice_lines(text_lines_df: DataFrame) -> DataFrame:
    """Parse records into invoice lines, using ``record_no`` as ``line_no``."""
    return extract_records(text_lines_df).selectExpr(
        "record_no AS line_no", *LINE_FIELDS
    )


def read_invoice_lines(
    spark: SparkSession, path: str | list[str], multiline: bool = False
) -> DataFrame:
    """Read invoice lines from CSV files. ``multiline`` allows line breaks in quoted fields."""
    text_lines_df = read_text_lines(spark, path)
    return invoice_lines(
        merge_multiline_records(text_lines_df) if multiline else text_lines_df
    )


def merge_multiline_records(text_lines_df: DataFrame) -> DataFrame:
    """Merge each multiline record in the output of :func:`read_text_lines` into a single row.

    Only lines of multiline records are grouped. An unclosed quote merges nothing and invalidates
    only its own line.
    """
    # Materialize first, because the generated line IDs depend on how the files are split.
    lines_df = _add_line_numbers(materialize(text_lines_df))
    multiline_keys_df = _find_multiline_records(lines_df).selectExpr(
        "file_path", "first", "explode(sequence(first, last)) AS number"
    )
    merged_df = (
        lines_df.join(multiline_keys_df, ["file_path", "number"])
        .groupBy("file_path", "file_name", "first")
        .agg(
            *to_columns(
                "array_sort(collect_list(struct(record_no, csv_text))) AS parts"
            )
        )
        .selectExpr(
            "parts[0].record_no", "file_name", r"array_join(parts.csv_text, '\n')"
        )
    )
    single_line_df = lines_df.join(
        multiline_keys_df, ["file_path", "number"], "left_anti"
    )
    return single_line_df.select("record_no", "file_name", "csv_text").union(merged_df)


def _add_line_numbers(text_lines_df: DataFrame) -> DataFrame:
    """Add each line's ``number`` within its file, using the line counts of preceding splits."""
    positions_df = text_lines_df.selectExpr("*", "record_no.*")
    split_keys = ["file_path", "file_block_start"]
    cumulative_count_expr = (
        "sum(size) OVER (PARTITION BY file_path ORDER BY file_block_start)"
    )
    offsets_df = (
        positions_df.groupBy(*split_keys)
        .agg(*to_columns("count(*) AS size", "max(line) AS last"))
        .selectExpr(*split_keys, f"{cumulative_count_expr} - last AS shift")
    )
    return positions_df.join(materialize(offsets_df), split_keys).selectExpr(
        "*", "line + shift AS number"
    )


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Find the ``first`` and ``last`` line of each multiline record with a quote parity scan.

    Each line is parsed from both start states: outside quotes and inside quotes. It either
    preserves the state, toggles it, or resets it (ends in the same state from both). Whether a line
    starts inside quotes therefore follows from the parity of the toggles since the last reset,
    which prefix sums compute across all splits in parallel. A line that is invalid from inside
    quotes is treated as the start of a new record, so unlike with a plain quote count, a stray
    quote does not corrupt the state for the rest of the file.
    """
    line_patterns = {
        "opens": _MULTILINE_START_PATTERN,
        "goes_on": _MULTILINE_CONTINUATION_PATTERN,
        "closes": _MULTILINE_END_PATTERN,
    }
    classified_df = (
        with_column_once(
            lines_df.filter("""contains(csv_text, '"')"""), _CONTENT_EXPR, "content"
        )
        .selectExpr(
            *("file_path", "file_block_start", "number"),
            *(
                f"{full_match('content', pattern)} AS {name}"
                for name, pattern in line_patterns.items()
            ),
        )
        .selectExpr("*", "opens = (goes_on OR opens AND NOT closes) AS settles")
    )

    def with_preceding_aggregates(
        df: DataFrame, **aggregates: dict[str, str]
    ) -> DataFrame:
        window_args = (["file_path"], "file_block_start", "number")
        return with_running_aggregates(
            df, *window_args, **aggregates, include_current=False
        )

    toggle_count_agg = {"flips": "int(opens AND NOT settles)"}
    last_reset_agg = {
        "settled": "if(settles, struct(number, flips + int(opens) AS phase), NULL)"
    }
    in_quotes_expr = "(flips + coalesce(settled.phase, 0)) % 2 = 1"
    record_start_agg = {
        "first": f"if(opens AND NOT ({in_quotes_expr} AND (goes_on OR closes)), number, NULL)"
    }
    with (
        materialized(classified_df) as quote_flags_df,
        materialized(
            with_preceding_aggregates(quote_flags_df, sums=toggle_count_agg)
        ) as toggle_counts_df,
        materialized(
            with_preceding_aggregates(toggle_counts_df, maxima=last_reset_agg)
        ) as quote_state_df,
    ):
        record_ends_df = with_preceding_aggregates(
            quote_state_df, maxima=record_start_agg
        ).filter(f"closes AND {in_quotes_expr}")
        return materialize(
            record_ends_df.selectExpr("file_path", "first", "number AS last")
        )


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a CSV file or folder as text lines. ``record_no`` orders them by file and position."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        f"{_POSITION_EXPR} AS record_no", _FILE_NAME_EXPR, "value AS csv_text"
    )


def stream_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the text lines of every CSV file that arrives in a folder."""
    lines_df = spark.readStream.options(**_NO_AGE_LIMIT_OPTIONS).text(
        folder, lineSep="\n"
    )
    return lines_df.selectExpr(_FILE_NAME_EXPR, "value AS csv_text")


def unpack_archive(text_lines_df: DataFrame, folder: str) -> None:
    """Write archived lines back out as text files, partitioned by ``file_name``.

    A very large file is written in several parts, so that no single task has to hold all of it.
    """
    (
        text_lines_df.hint("rebalance", "file_name")
        .sortWithinPartitions("file_name", "record_no")
        .select("file_name", "csv_text")
        .write.mode("append")
        .partitionBy("file_name")
        .text(folder)
    )


def stream_unpacked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of every file that :func:`unpack_archive` writes to a folder."""
    lines_df = spark.readStream.schema("value string, file_name string").text(
        folder, lineSep="\n"
    )
    return lines_df.selectExpr("file_name", "value AS csv_text")
