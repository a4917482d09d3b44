"""Tests for row-level transforms: tokenization, invoice flattening and notifications."""

import pytest

from tests.awkward import NEW_YEAR
from tests.support import assert_same_rows, invoice
from tillstream.invoices.lines import flatten, flatten_envelopes
from tillstream.loyalty.notifications import (
    FULL_MESSAGE_FIELDS,
    compute_earned_points,
    to_notifications,
)
from tillstream.operators.compare import assert_equivalent
from tillstream.operators.nested import flatten_all
from tillstream.schemas import FLAT_LINE, INVOICE, build_struct
from tillstream.words.counts import count_words, explode_words


def test_word_counts_match_schema_and_preserve_case_and_punctuation(spark):
    lines = spark.createDataFrame(
        [("tea , more tea and Tea .",), ("tea.",)], "value string"
    )
    counts = {"tea": 2, ",": 1, "more": 1, "and": 1, "Tea": 1, ".": 1, "tea.": 1}
    assert_equivalent(
        count_words(lines),
        spark.createDataFrame(counts.items(), "word string, count long not null"),
    )


@pytest.mark.parametrize(
    ("line", "separator", "words"),
    [
        (None, " ", []),
        ("", " ", [""]),
        (" a  b ", " ", ["", "a", "", "b", ""]),
        ("a\tb\nc\u00a0d", " ", ["a\tb\nc\u00a0d"]),
        ("a.b|c", ".", ["a", "b|c"]),
    ],
)
def test_explode_words_splits_only_on_literal_separator(spark, line, separator, words):
    lines = spark.createDataFrame([(line,)], "value string")
    assert [
        row.word for row in explode_words(lines, separator=separator).collect()
    ] == words


def test_flatten_returns_one_row_per_line_item(spark):
    invoices = [
        invoice(
            "1",
            "a",
            "a",
            DeliveryAddress={"City": "Ash", "State": "North", "PinCode": "001"},
        ),
        invoice("2", InvoiceLineItems=[None]),
        invoice("3"),
        invoice("4", InvoiceLineItems=None),
    ]
    lines = flatten(spark.createDataFrame(invoices, INVOICE))
    delivery_line = (
        "1",
        NEW_YEAR,
        *[None] * 5,
        "Ash",
        "North",
        "001",
        "a",
        None,
        None,
        1,
        None,
    )
    assert lines.schema == FLAT_LINE
    assert lines.collect() == [
        delivery_line,
        delivery_line,
        ("2", NEW_YEAR, *[None] * 13),
    ]

    envelopes = spark.createDataFrame(
        [(payload,) for payload in [*invoices, None]], build_struct(value=INVOICE)
    )
    assert_equivalent(flatten_envelopes(envelopes), lines)


def test_flatten_all_zips_sibling_arrays(spark):
    schema = "id int, `a.b` struct<ID: int>, tags array<string>, items array<struct<id: int, notes: array<int>>>"
    rows = [
        (1, (9,), ["x", "y", "z"], [(5, [7, 8]), (6, None)]),
        (2, None, None, [None]),
        (3, None, [], None),
    ]
    flattened = flatten_all(spark.createDataFrame(rows, schema))
    assert flattened.columns == ["id", "ID_2", "tags", "id_3", "notes"]
    assert_same_rows(
        flattened.collect(),
        [
            (1, 9, "x", 5, 7),
            (1, 9, "x", 5, 8),
            (1, 9, "y", 6, None),
            (1, 9, "z", None, None),
            (2, *[None] * 4),
        ],
    )


def test_notifications_are_compact_json_without_nulls(spark):
    rows = [
        invoice("1", CustomerCardNo="007", TotalAmount=3.0),
        invoice("2", TotalAmount=-5e7),
        {},
    ]
    invoices = spark.createDataFrame(rows, INVOICE)
    assert to_notifications(invoices).collect() == [
        (
            "1",
            '{"CustomerCardNo":"007","TotalAmount":3.0,"EarnedLoyaltyPoints":0.6000000000000001}',
        ),
        ("2", '{"TotalAmount":-5.0E7,"EarnedLoyaltyPoints":-1.0E7}'),
        (None, "{}"),
    ]
    full_message = '{"InvoiceNumber":"1","CustomerCardNo":"007","TotalAmount":3.0,"EarnedLoyaltyPoints":1.5}'
    assert to_notifications(invoices, FULL_MESSAGE_FIELDS, rate=0.5).first() == (
        "1",
        full_message,
    )
    assert compute_earned_points(invoices).columns == list(FULL_MESSAGE_FIELDS)
