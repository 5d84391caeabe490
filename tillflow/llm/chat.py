"""Apply a chat template to conversations containing text, images, audio and documents.

A turn is rendered as ``<|role|>``, a newline, its parts in order, ``</s>`` and a newline. A visitor
renders each part as text or a placeholder. Full and partial control strings in text are escaped
with a backslash after their first character, so text cannot end a turn or inject an attachment.
Only built-in Spark functions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.llm.runtime import let, quoted
from tillflow.operators.running import with_running_aggregates

PART_SCHEMA = """struct<type: string, text: string, uri: string, width: int, height: int,
    seconds: double, pages: int>"""

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}

# This template's delimiters, plus those of other common templates that a model may have learned.
CONTROL_STRINGS = (
    ROLE_START,
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    *PLACEHOLDERS.values(),
)

_TURN_ORDER = "turn NULLS LAST, role, segments"
# Number of consecutive turn numbers per bucket. One task computes each bucket's running byte total.
_TURNS_PER_BUCKET = 1024


def _build_escape_pattern() -> str:
    """Build a regex matching the first character of a control string.

    It matches when followed by the rest of the control string, by a backslash, or by a possibly
    empty prefix of the rest that runs to the end of the part.
    """
    patterns = []
    for first_char in dict.fromkeys(control[0] for control in CONTROL_STRINGS):
        suffixes = [
            control[1:] for control in CONTROL_STRINGS if control[0] == first_char
        ]
        truncated = {
            re.escape(suffix[:end]) + r"\z"
            for suffix in suffixes
            for end in range(len(suffix))
        }
        lookahead = "|".join([*map(re.escape, [*suffixes, "\\"]), *sorted(truncated)])
        patterns.append(f"{re.escape(first_char)}(?={lookahead})")
    return "|".join(patterns)


def escape_control_strings(text: str) -> str:
    return (
        f"regexp_replace({text}, {quoted(_build_escape_pattern())}, {quoted(r'$0\\')})"
    )


def unescape_control_strings(text: str) -> str:
    first_chars = re.escape(
        "".join(dict.fromkeys(control[0] for control in CONTROL_STRINGS))
    )
    return f"regexp_replace({text}, {quoted(rf'([{first_chars}])\\')}, '$1')"


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part and computes how many tokens a model's encoder expands it to.

    An attachment with a null, negative or non-finite size counts as the minimum of one token.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: str) -> str:
        """Return a SQL expression for a part's segment. Unknown part types are treated as text."""
        cases = " ".join(
            f"WHEN '{kind}' THEN {getattr(self, f'visit_{kind}')(part)}"
            for kind in PLACEHOLDERS
        )
        return f"CASE {part}.type {cases} ELSE {self.visit_text(part)} END"

    def visit_text(self, part: str) -> str:
        return _build_segment(
            "text", escape_control_strings(f"coalesce({part}.text, '')")
        )

    def visit_image(self, part: str) -> str:
        dimensions = (f"greatest({part}.{dim}, 0)" for dim in ("width", "height"))
        patch_counts = (f"ceil({dim} / {self.patch_pixels})" for dim in dimensions)
        return self._attachment("image", part, " * ".join(patch_counts))

    def visit_audio(self, part: str) -> str:
        frame_count = f"{part}.seconds * {self.tokens_per_second}"
        return self._attachment(
            "audio", part, f"if({frame_count} < 1e15, ceil({frame_count}), NULL)"
        )

    def visit_document(self, part: str) -> str:
        return self._attachment(
            "document", part, f"{part}.pages * {self.tokens_per_page}L"
        )

    def _attachment(self, kind: str, part: str, token_count: str) -> str:
        return _build_segment(
            kind,
            quoted(PLACEHOLDERS[kind]),
            f"{part}.uri",
            f"greatest({token_count}, 1)",
        )


def _build_segment(
    kind: str, text: str, uri: str = "NULL", token_count: str = "0"
) -> str:
    return f"""named_struct('kind', '{kind}', 'piece', {text},
        'uri', CAST({uri} AS string), 'tokens', CAST({token_count} AS long))"""


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Wrap plain ``text`` in the ``parts`` column that :func:`format_conversations` expects."""
    part_expr = (
        f"CAST(struct('text', text, NULL, NULL, NULL, NULL, NULL) AS {PART_SCHEMA})"
    )
    return turns.withColumn("parts", *to_columns(f"array({part_expr})"))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Aggregate (conv_id, turn, role, parts) rows into one row per conversation.

    ``formatted`` is the rendered text. ``loss_mask`` lists the text spans of ``trained_role``, and
    ``attachments`` lists the placeholders with their URIs and token counts. Both are sorted and use
    UTF-8 byte offsets. ``attachment_tokens`` is the sum of the attachment token counts.

    Turns are ordered by number (nulls last), then by role and content. Duplicate rows are kept. A
    null role, text or parts list is treated as empty, and rows with a null id form one
    conversation. Other columns are ignored. For conversations too long for one row, see
    :func:`format_sections`.
    """
    return _concat_segments(_with_segments(turns, visitor), ["conv_id"], trained_role)


def format_sections(
    turns: DataFrame,
    section_bytes: int = 2**20,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Like :func:`format_conversations`, but return one row per ``section`` of whole turns.

    Section n holds the turns that start in the n-th ``section_bytes`` block of the conversation's
    text, with offsets relative to the section start. Concatenating the sections in order gives the
    full text. As long as turns are numbered, no single task has to hold an entire long conversation.
    """
    if section_bytes < 1:
        raise ValueError("a section must have at least one byte")
    with_sizes = _with_segments(turns, visitor).selectExpr(
        "*",
        "struct(conv_id) AS conversation",
        "aggregate(segments, 0L, (total, segment) -> total + octet_length(segment.piece)) AS bytes",
    )
    bucket_expr = f"coalesce(floor(turn / {_TURNS_PER_BUCKET}), {2**63 - 1}L)"
    with_offsets = with_running_aggregates(
        with_sizes,
        ["conversation"],
        bucket_expr,
        _TURN_ORDER,
        sums={"reached": "bytes"},
    )
    with_sections = with_offsets.selectExpr(
        "*", f"(reached - bytes) div {section_bytes:d} AS section"
    )
    return _concat_segments(with_sections, ["conv_id", "section"], trained_role)


def _with_segments(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Build each turn's ``segments``: the header, one segment per part, and the end delimiter."""
    header_expr = f"{quoted(ROLE_START)} || url_encode(role) || {quoted(ROLE_END)}"
    segments_expr = f"""concat(
        array({_build_segment("mark", header_expr)}),
        transform(coalesce(parts, array()), part -> {visitor.visit("part")}),
        array({_build_segment("mark", quoted(TURN_END))}))"""
    normalized = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "parts"
    )
    return normalized.selectExpr(
        "conv_id", "turn", "role", f"{segments_expr} AS segments"
    )


def _concat_segments(turns: DataFrame, keys: list[str], trained_role: str) -> DataFrame:
    """Concatenate the turns' segments per ``keys`` group and compute their byte offsets."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY"
    with_offsets = (
        turns.selectExpr(
            "*", f"row_number() OVER ({window_prefix} {_TURN_ORDER}) AS number"
        )
        .selectExpr(*keys, "role", "number", "posexplode(segments) AS (place, segment)")
        .selectExpr(*keys, "role", "number", "place", "segment.*")
        .selectExpr("*", "CAST(octet_length(piece) AS long) AS length")
        .selectExpr(
            "*",
            f"sum(length) OVER ({window_prefix} number, place ROWS UNBOUNDED PRECEDING) - length AS start",
        )
    )
    in_loss_mask = f"kind = 'text' AND length > 0 AND role = {quoted(trained_role)}"
    return with_offsets.groupBy(*keys).agg(
        *to_columns(
            "array_join(sort_array(collect_list(struct(start, piece))).piece, '') AS formatted",
            f"sort_array(collect_list(if({in_loss_mask}, struct(start, length), NULL))) AS loss_mask",
            """sort_array(collect_list(if(tokens > 0, struct(start, kind, uri, tokens), NULL)))
                   AS attachments""",
            "sum(tokens) AS attachment_tokens",
        )
    )


def parse_turns(formatted: str) -> str:
    """Return a SQL expression that parses formatted text into a (role, text) struct per turn."""
    role_expr = f"substring(header, {len(ROLE_START) + 1})"
    text_expr = f"substring(turn, length(header) + {len(ROLE_END) + 1})"
    turn_expr = let(
        f"substring_index(turn, {quoted(ROLE_END)}, 1)",
        "header",
        f"struct(url_decode({role_expr}) AS role, {unescape_control_strings(text_expr)} AS text)",
    )
    split_expr = (
        f"filter(split({formatted}, {quoted(re.escape(TURN_END))}), turn -> turn <> '')"
    )
    return f"transform({split_expr}, turn -> {turn_expr})"


def extract_masked_text(formatted: str, mask: str) -> str:
    """Return a SQL expression for the concatenated, unescaped text covered by a loss mask."""
    span_expr = "CAST(substring(bytes, span.start + 1, span.length) AS string)"
    concat_expr = f"array_join(transform({mask}, span -> {unescape_control_strings(span_expr)}), '')"
    return let(f"CAST({formatted} AS binary)", "bytes", concat_expr)
