"""Tests for JSON decoding, encoding and schema inference. The malformed payloads are synthetic."""

import json

import pytest

from tests.support import invoice
from tillstream.invoices.decoding import (
    decode_envelopes,
    decode_invoices,
    encode_invoices,
)
from tillstream.operators.inference import infer_json_schema, schema_paths, type_label
from tillstream.quality.payloads import validate_records
from tillstream.schemas import INVOICE, TEXT, project_schema, build_struct


def records(spark, *payloads):
    rows = [
        (payload.encode() if isinstance(payload, str) else payload,)
        for payload in payloads
    ]
    return spark.createDataFrame(rows, "record_value binary")


def get_non_null_fields(row):
    return {name: value for name, value in row.asDict().items() if value is not None}


@pytest.mark.parametrize(
    ("payload", "fields"),
    [
        ('{"StoreID":"S","Unknown":1,"posid":"P"}', {"StoreID": "S"}),
        ('{"TotalAmount":"1.5","CGST":2}', {"CGST": 2.0}),
        (
            '{"NumberOfItems":2147483648,"CreatedTime":2147483648}',
            {"CreatedTime": 2147483648},
        ),
        ('{"NumberOfItems":1.0,"PosID":"P"}', {"PosID": "P"}),
        (
            '{"InvoiceNumber":17,"PosID":{"a":[true]}}',
            {"InvoiceNumber": "17", "PosID": '{"a":[true]}'},
        ),
        (
            '{"DeliveryAddress":"x","InvoiceLineItems":3,"PosID":"\\u00e9\\n"}',
            {"PosID": "é\n"},
        ),
        ('{"InvoiceLineItems":[]}', {"InvoiceLineItems": []}),
        (
            '{"TotalAmount":"Infinity","CGST":"NaN","SGST":"-INF","CESS":1e3}',
            {"CESS": 1000.0},
        ),
        (
            '{"InvoiceNumber":12345678.0,"PosID": 1.50}',
            {"InvoiceNumber": "12345678.0", "PosID": "1.50"},
        ),
        (
            '{"PosID":1e3,"CESS":1.50,"StoreID":"\\"PosID\\":2"}',
            {"PosID": "1e3", "CESS": 1.5, "StoreID": '"PosID":2'},
        ),
        (
            '{"TotalAmount":-Infinity,"CGST":"NaN","PosID":"NaN"}',
            {"TotalAmount": float("-inf"), "PosID": "NaN"},
        ),
        ('{"PosID":-0}', {"PosID": "-0"}),
        ('{"PosID":1E999}', {"PosID": "1E999"}),
        (
            '{"DeliveryAddress":{"City":2.50}}',
            {"DeliveryAddress": (None, "2.50", None, None, None)},
        ),
        (
            '{"InvoiceLineItems":[{"ItemCode":2.50,"ItemPrice":"NaN"}]}',
            {"InvoiceLineItems": [("2.50", *[None] * 4)]},
        ),
        ('{"PosID":"P","DeliveryAddress":{"City":tru}}', {}),
        ('[{"PosID":"P"}]', {}),
        (b"\xff\xfe", {}),
        ("", {}),
        (None, {}),
    ],
)
def test_decoding_keeps_schema_compatible_fields(spark, payload, fields):
    assert [
        get_non_null_fields(row)
        for row in decode_invoices(records(spark, payload)).collect()
    ] == [fields]


def test_truncated_payloads_decode_to_all_nulls(spark):
    payload = json.dumps(
        invoice(
            "1",
            "a",
            "b",
            TotalAmount=-1.5e3,
            DeliveryAddress={"City": 'A "b"'},
            PosID=None,
        )
    )
    rows = decode_invoices(
        records(spark, *[payload[:end] for end in range(len(payload))])
    ).collect()
    assert [get_non_null_fields(row) for row in rows] == [{}] * len(payload)


def test_element_type_mismatch_does_not_null_entire_array(spark):
    row = decode_invoices(
        records(spark, '{"InvoiceLineItems":[7,{"ItemCode":"a","ItemQty":"x"},null]}')
    ).first()
    assert [item and get_non_null_fields(item) for item in row.InvoiceLineItems] == [
        None,
        {"ItemCode": "a"},
        None,
    ]


def test_decoding_supports_custom_schema_and_field_projection(spark):
    source_df = records(
        spark, '{"Coupon":"C","InvoiceLineItems":[{"ItemCode":"a","ItemQty":2}]}', "no"
    )
    assert decode_envelopes(source_df, schema=build_struct(Coupon=TEXT)).collect() == [
        (("C",),),
        (None,),
    ]
    assert decode_invoices(source_df, "InvoiceLineItems.ItemQty").collect() == [
        ([(2,)],),
        (None,),
    ]


def test_project_schema_rejects_unknown_fields():
    with pytest.raises(KeyError):
        project_schema(INVOICE, "DeliveryAddress.Floor")


def test_encoding_restores_field_name_case_and_omits_null_fields(spark):
    rows = [
        {
            "invoicenumber": "1",
            "cess": float("nan"),
            "invoicelineitems": [None, {"itemqty": 2}],
        }
    ]
    lowercase_df = spark.createDataFrame(rows, INVOICE.toDDL().lower())
    expected_json = (
        '{"InvoiceNumber":"1","CESS":NaN,"InvoiceLineItems":[null,{"ItemQty":2}]}'
    )
    assert encode_invoices(lowercase_df).collect() == [(None, expected_json)]


def test_quarantine_validation_is_stricter_than_decoding(spark):
    valid_json = json.dumps(invoice("1", "a", Extra=[1]))
    reasons = {
        f" {valid_json}\n": None,
        valid_json + " thanks": "not_json",
        valid_json + "," + valid_json: "not_json",
        valid_json + "] junk": "not_json",
        valid_json + ",0] junk": "not_json",
        valid_json.replace('"', "'"): "not_json",
        valid_json.replace('"a"', '"a\tb"'): "not_json",
        valid_json.replace('"Extra": [1]', '"TotalAmount":"Infinity"'): "mistyped",
        valid_json.replace('"Extra": [1]', '"Extra":1,"Extra":2'): None,
        valid_json.replace('"a"', '"é"').encode("latin-1"): "not_json",
        valid_json.replace("[1]", "NaN"): "not_json",
        "\t": "not_json",
        "  ": "no_payload",
        '{"CESS":true}': "mistyped",
        '{"invoiceNumber":"1"}': "no_number",
        json.dumps(invoice("1")): "no_items",
    }
    assert [
        row.reason for row in validate_records(records(spark, *reasons)).collect()
    ] == list(reasons.values())


def test_schema_inference_finds_all_field_paths_and_types(spark):
    lines = [
        '{"n":1,"x":1,"mixed":{"a":1},"nothing":null,"list":[{"b":true}],"N":"","OBJECT< `":{}}',
        ' {"x":1.0,"mixed":3,"huge":18446744073709551616,"list":[null,{"c":[1e3]}],"N":1,"N":2}',
        '[{"ignored":1}]',
        '{"cut":',
        '{"followed":1} junk',
    ]
    schema = infer_json_schema(
        spark.createDataFrame([(line,) for line in lines], "value string")
    )
    assert [
        (path, type_label(data_type)) for path, data_type in schema_paths(schema)
    ] == [
        ("N", "string"),
        ("OBJECT< `", "struct"),
        ("huge", "double"),
        ("list", "array"),
        ("list[]", "struct"),
        ("list[].b", "boolean"),
        ("list[].c", "array"),
        ("list[].c[]", "double"),
        ("mixed", "string"),
        ("n", "bigint"),
        ("nothing", "string"),
        ("x", "double"),
    ]
