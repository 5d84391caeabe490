"""Round-trip tests for conversation formatting. All turns are synthetic."""

from tests.llm.corpora import with_conflicting_columns
from tillflow.llm import chat

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
FRAGMENTS = [*chat.CONTROL_STRINGS, "<", "</", "/s>", "s>", "|", "|>\n", "[", "INST]"]
FRAGMENTS += ["\\", "é🙂", "$1"]


def format_and_parse(turns_df) -> dict:
    parsed_df = chat.format_conversations(turns_df).selectExpr(
        "*",
        f"{chat.parse_turns('formatted')} AS turns",
        f"{chat.extract_masked_text('formatted', 'loss_mask')} AS loss",
    )
    return {row.conv_id: row for row in parsed_df.collect()}


def part(part_type, **fields):
    return {"type": part_type} | fields


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        part("text", text="What is <image>?"),
        part("image", uri="cat.png", width=56, height=29),
        part("audio", uri="a.wav", seconds=2.01),
    ]
    assistant_parts = [
        part("document", uri="d.pdf", pages=2),
        part("text", text="A cat."),
        part("image"),
    ]
    turns_df = spark.createDataFrame(
        [(1, 2, "assistant", assistant_parts), (1, 1, "user", user_parts)], PARTS_SCHEMA
    )
    row = format_and_parse(turns_df)[1]
    assert row.formatted == (
        "<|user|>\nWhat is <\\image>?<image><audio></s>\n"
        "<|assistant|>\n<document>A cat.<image></s>\n"
    )
    assert [(a.kind, a.uri, a.tokens) for a in row.attachments] == [
        *(("image", "cat.png", 4), ("audio", "a.wav", 51)),
        *(("document", "d.pdf", 512), ("image", None, 1)),
    ]
    assert all(
        row.formatted[a.start :].startswith(f"<{a.kind}>") for a in row.attachments
    )
    assert (row.attachment_tokens, row.loss) == (568, "A cat.")


def test_control_strings_are_escaped_even_across_parts(spark, chance):
    def random_text():
        return "".join(chance.choices(FRAGMENTS, k=chance.randrange(4)))

    roles = ("user", "assistant", "to|>\nol </s>")
    conversations = {
        n: [(role, [random_text(), random_text(), random_text()]) for role in roles]
        for n in range(300)
    }
    rows = [
        (conv_id, turn, role, [part("text", text=text) for text in texts])
        for conv_id, turns in conversations.items()
        for turn, (role, texts) in enumerate(turns)
    ]
    for conv_id, row in format_and_parse(
        spark.createDataFrame(rows, PARTS_SCHEMA)
    ).items():
        assert row.turns == [
            (role, "".join(texts)) for role, texts in conversations[conv_id]
        ]
        assert row.loss == "".join(conversations[conv_id][1][1])
        counts = {
            control: row.formatted.count(control) for control in chat.CONTROL_STRINGS
        }
        assert counts == dict.fromkeys(counts, 0) | {"<|": 3, "</s>": 3}


def test_sections_are_size_bounded_and_concatenate_to_full_conversation(spark, chance):
    roles = ("user", "assistant", None)
    rows = [(1, n // 2, chance.choice(roles), f"é</s>{n}") for n in range(-50, 9000)]
    rows += [(1, None, "assistant", "last"), (None, 0, "assistant", "x" * 5000)]
    rows += [
        (None, 1, "assistant", "twice"),
        (None, 1, "assistant", "twice"),
        (2, 0, None, None),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "section", "bytes"
    )
    turns_df = chat.with_text_parts(turns_df)
    loss_expr = f"{chat.extract_masked_text('formatted', 'loss_mask')} AS loss"
    all_sections = (
        chat.format_sections(turns_df, 4096)
        .selectExpr("*", loss_expr)
        .orderBy("section")
        .collect()
    )
    for conv_id, conversation in format_and_parse(turns_df).items():
        sections = [row for row in all_sections if row.conv_id == conv_id]
        assert "".join(row.formatted for row in sections) == conversation.formatted
        assert "".join(row.loss for row in sections) == conversation.loss
    assert (
        max(len(row.formatted.encode()) for row in all_sections if row.conv_id == 1)
        < 4096 + 40
    )
    assert [row.section for row in all_sections if row.conv_id is None] == [0, 1]
    assert chat.format_sections(spark.createDataFrame([], PARTS_SCHEMA)).collect() == []


def test_handles_edge_case_rows(spark):
    long_text = "é</s>" * 100_000
    rows = [(1, None, "assistant", "last"), (1, 0, None, None), (1, 1, "user", "b")]
    rows += [
        (1, 1, "user", "a"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
    ]
    rows += [
        (None, 0, "assistant", long_text),
        *((2, n, "assistant", f"{n},") for n in range(3000)),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "parts", "segments", "start"
    )
    parsed = format_and_parse(chat.with_text_parts(turns_df))
    assert [text for _, text in parsed[1].turns] == [
        "",
        "a",
        "b",
        "twice",
        "twice",
        "last",
    ]
    assert (parsed[1].turns[0].role, parsed[1].loss, parsed[None].loss) == (
        "",
        "twicetwicelast",
        long_text,
    )
    assert parsed[2].loss == "".join(f"{n}," for n in range(3000))

    invalid_parts = [None, part("video", text="v"), part("audio", seconds=float("nan"))]
    parsed = format_and_parse(
        spark.createDataFrame(
            [(1, 0, "user", None), (1, 1, "user", invalid_parts)], PARTS_SCHEMA
        )
    )
    assert parsed[1].formatted == "<|user|>\n</s>\n<|user|>\nv<audio></s>\n"
    assert parsed[1].attachment_tokens == 1
    assert format_and_parse(spark.createDataFrame([], PARTS_SCHEMA)) == {}
