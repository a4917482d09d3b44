"""Tests for quarantined payload repair, checked against a pure-Python reference implementation."""

import datetime as dt
import json
import re

from pyspark.sql.types import ArrayType, StructType

from tests.support import assert_same_rows, sql
from tillstream.quality.queries import redrive_quarantined_records
from tillstream.schemas import DOUBLE, INT, INVOICE, TEXT


class RawNumber(str):
    """A JSON number that preserves its original text from the payload."""


def refuse(constant):
    raise ValueError(constant)


def json_text(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(key)}:{json_text(field_value)}"
                for key, field_value in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    return (
        str(value)
        if isinstance(value, RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def lookup_field(fields, name):
    matches = [
        value
        for key, value in fields.items()
        if key.encode().lower() == name.encode().lower()
    ]
    return fields.get(name, matches[0] if len(matches) == 1 else None)


def repair(value, data_type, field_name=None):
    if value is None:
        return None
    if data_type == TEXT:
        return str(value) if isinstance(value, str) else json_text(value)
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return [
            repair(lookup_field(value, field.name), field.dataType, field.name)
            for field in data_type
        ]
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [repair(element, data_type.elementType) for element in value]
    if isinstance(value, str) and not isinstance(data_type, (StructType, ArrayType)):
        if re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value, re.ASCII):
            limit = 2**31 if data_type == INT else 2**63
            if data_type == DOUBLE or -limit <= int(value) < limit:
                return float(value) if data_type == DOUBLE else int(value)
        if field_name == "CreatedTime" and re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)", value
        ):
            return round(
                dt.datetime.fromisoformat(value.replace("Z", "+00:00")).timestamp()
                * 1000
            )
    raise ValueError(value)


def outcome(payload):
    try:
        fields = json.loads(
            (payload or b"").decode(),
            parse_int=RawNumber,
            parse_float=RawNumber,
            parse_constant=refuse,
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return ["not_json"]
    try:
        invoice = repair(fields, INVOICE)
    except ValueError:
        return ["mistyped"]
    return (
        ["no_number"]
        if invoice[0] is None
        else ["passed", *invoice] if invoice[-1] else ["no_items"]
    )


def test_redrive_matches_reference_implementation(spark, data_dir):
    records = sql(
        data_dir,
        "SELECT partition_no, record_offset, record_value FROM invoice_quarantine",
    )
    expected = [
        [*partition_offset, *outcome(payload), *[None] * 16][:19]
        for *partition_offset, payload in records
    ]
    assert_same_rows(redrive_quarantined_records(spark, data_dir).collect(), expected)
    assert {row[2] for row in expected} == {
        "not_json",
        "mistyped",
        "no_number",
        "no_items",
        "passed",
    }
