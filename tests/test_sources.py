"""Test file, message and topic sources on synthetic input, much of it deliberately malformed."""

import csv
import json
import random
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import make_invoice_lines_df, make_df, make_messages_df
from tillflow.jobs.publish import publish
from tillflow.plans.events import build_event_log, build_line_events
from tillflow.schemas import CSV_RECORDS, EVENT_MESSAGES, MESSAGE_FIELDS
from tillflow.sources import csv_files
from tillflow.sources.messages import decode, encode


def test_csv_lines_are_classified_and_split(spark):
    long_text = 'a""b' * 20_000
    cases = [
        ("\ufeff" + csv_files.HEADER + "\r", "header", None),
        ("\r", "blank", None),
        (" ", "malformed", None),
        ("1,2, x\\ ,4,5,6,7,8\r", "record", " x\\ "),
        ('1,2,"a,""b""",4,5,6,7,"8"', "record", 'a,"b"'),
        ('1,2,"",4,5,6,7,8', "record", None),
        (",,,,,,,", "record", None),
        (f'1,2,"{long_text}",4,5,6,7,8', "record", long_text.replace('""', '"')),
        ('1,2,8" wide,4,5,6,7,8', "malformed", None),
        ('1,2,"open,4,5,6,7,8', "malformed", None),
        ('1,2,"a"b,4,5,6,7,8', "malformed", None),
        ("1,2,3,4,5,6,7", "malformed", None),
        ("1,2,3,4,5,6,7,8,", "malformed", None),
    ]
    rows = [
        {"record_no": record_no, "csv_text": case[0]}
        for record_no, case in enumerate(cases)
    ]
    parsed_df = csv_files.split_lines(make_df(spark, CSV_RECORDS, rows))
    actual = collect_sorted_rows(parsed_df.select("record_no", "kind", "description"))
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_line_numbers_preserve_file_order_across_splits(spark, tmp_path):
    for day in (2, 1):
        records = (f"{day}-{n:03},a,,1,1/1/2011 0:00,1,,\r\n" for n in range(300))
        (tmp_path / f"day{day}.csv").write_text(
            csv_files.HEADER + "\r\n" + "".join(records)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = csv_files.read_invoice_lines(session, str(tmp_path))
    invoices = [row.invoice_no for row in lines_df.orderBy("line_no").collect()]
    assert invoices == [f"{day}-{n:03}" for day in (1, 2) for n in range(300)]


def test_multiline_option_parses_quoted_newlines(spark, tmp_path):
    records = ['2,a,"two\nlines, ""quoted""",1,d,1,,', "too,short", "1,a, x\\ ,1,d,1,,"]
    (tmp_path / "day.csv").write_text("\n".join([csv_files.HEADER, *records]))
    lines_df = csv_files.read_invoice_lines(spark, str(tmp_path), multiline=True)
    assert lines_df.count() == 2
    actual = (
        lines_df.orderBy("line_no")
        .select("invoice_no", "description", "country")
        .collect()
    )
    assert actual == [("2", 'two\nlines, "quoted"', None), ("1", " x\\ ", None)]


def test_single_multiline_csv_is_read_in_parallel(spark, tmp_path):
    rng = random.Random(9)
    tokens = [
        "a",
        "달",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        '",',
        ',"',
        "\n1,2,3,4,5,6,7,8\n",
    ]

    def random_field() -> str:
        return "".join(rng.choices(tokens, k=rng.choice([0, 0, 1, 4])))

    records = [[f"{n:04}", *(random_field() for _ in range(7))] for n in range(1500)]
    # Include a field that spans several input splits.
    records[700][2] = "plain line\n" * 1500
    with open(tmp_path / "day.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([csv_files.HEADER.split(","), *records])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    assert csv_files.read_text_lines(session, str(tmp_path)).rdd.getNumPartitions() > 15
    lines_df = csv_files.read_invoice_lines(session, str(tmp_path), multiline=True)
    actual = lines_df.orderBy("line_no").drop("line_no").collect()
    assert [[value or "" for value in row] for row in actual] == records


def test_unbalanced_quote_drops_only_its_own_line(spark, tmp_path):
    # Mix malformed lines with valid single-line and multiline records.
    descriptions = [
        '8" wide',
        "a",
        '"b\nb"',
        '"never closed',
        "c",
        '"d\nd"',
        '"again',
        '"e,e"',
        '"open',
    ]
    (tmp_path / "1.csv").write_text(
        "\n".join(f"1,2,{text},4,5,6,7,8" for text in descriptions)
    )
    (tmp_path / "2.csv").write_text('closed",4,5,6,7,8\n1,2,"f\n\nf",4,5,6,7,8')
    lines_df = csv_files.read_invoice_lines(
        spark, str(tmp_path), multiline=True
    ).orderBy("line_no")
    actual = [row.description for row in lines_df.collect()]
    assert actual == ["a", "b\nb", "c", "d\nd", "e,e", "f\n\nf"]


@pytest.mark.parametrize("fields", [(), ("tag",)])
def test_decode_accepts_only_a_single_utf8_json_object(spark, fields):
    valid = [b"{}", b' {"tag": "a"}\n', b'{"Tag": "a", "more": [1, {"x": null}]}']
    invalid = [
        None,
        b"",
        b"null",
        b"42",
        b'"a"',
        b"[{}]",
        b"{} x",
        b"{}}",
        b"{},{}",
        b"{'tag': 'a'}",
    ]
    invalid += [
        b'{"tag": "a"',
        b'{"tag": "a",}',
        b'{"tag": "\xff"}',
        b'{"x": "\\q"}',
        b'{"x": NaN}',
    ]
    invalid += [b'{"country": "a\nb"}', b'{"quantity": 01}', b"\xef\xbb\xbf{}"]
    # Synthetic injection payloads that try to close the decoder's JSON wrapper.
    invalid += [
        b'{"tag":"a"}],"x":[1',
        b'{"tag":"a"}],"closed":true}',
        b'{"tag":"a"},{}]}',
    ]
    decoded_df = decode(make_messages_df(spark, valid + invalid), *fields)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            decoded_df.select("msg_offset", "decoded", "tag")
        )
    ] == [
        (True, None),
        (True, "a"),
        (True, None),
        *[(False, None)] * len(invalid),
    ]


def test_invalid_number_nulls_only_its_own_field(spark):
    cases = [
        ("6", "2.555", 6, Decimal("2.56")),
        ("-2147483648", "-1e2", -(2**31), Decimal(-100)),
        ("2147483648", "100000000", None, None),
        ("6.0", "7", None, Decimal(7)),
        ('"6"', '"2.5"', None, None),
        ("true", "[1]", None, None),
        ('{"k": 1, "k": 2}', "3", None, Decimal(3)),
    ]
    payloads = [
        f'{{"quantity": {quantity}, "unit_price": {price}, "customer_id": 20001}}'.encode()
        for quantity, price, *_ in cases
    ]
    fields = ("msg_offset", "quantity", "unit_price", "customer_id")
    actual = collect_sorted_rows(
        decode(make_messages_df(spark, payloads)).select(*fields)
    )
    assert [row[1:] for row in actual] == [(*case[2:], "20001") for case in cases]


def collect_tags_and_invoices(log_df):
    messages = collect_sorted_rows(log_df.select("message_no", "tag", "invoice_no"))
    return [f"{tag[0]}:{invoice}" for _, tag, invoice in messages]


def test_completion_marker_follows_each_consecutive_run_of_invoice_lines(spark):
    lines_df = make_invoice_lines_df(
        spark,
        ("X", "1", "12/1/2010 8:02"),
        ("Y", "1", "12/1/2010 8:01"),
        ("X", "2", "12/1/2010 8:00"),
        ("Z", "1", "12/1/2010 23:59"),
        ("Z", "2", "12/5/2010 0:01"),
        (None, "1", "12/5/2010 0:01"),
        (None, "2", "12/5/2010 0:02"),
        ("Z", "3", "never"),
    )
    assert collect_tags_and_invoices(build_event_log(build_line_events(lines_df))) == [
        *("i:X", "c:X", "i:Y", "c:Y", "i:X", "c:X"),
        *("i:Z", "i:Z", "c:Z", "i:None", "i:None", "c:None"),
    ]


def test_encode_decode_round_trip(spark, data_dir):
    log_df = build_event_log(
        build_line_events(
            spark.read.parquet(f"{data_dir}/sf0.01/invoice_lines.parquet")
        )
    )
    columns = ("message_no", *MESSAGE_FIELDS)
    assert collect_sorted_rows(
        decode(encode(log_df)).select(*columns)
    ) == collect_sorted_rows(log_df.select(*columns))
