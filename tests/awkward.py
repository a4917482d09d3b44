"""Generate a small edge-case dataset with skewed keys, duplicates, nulls, extreme values and malformed text.

All data is synthetic, including the card numbers, phone numbers, names and corrupted payloads.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import math
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schemas import INVOICE_SCALARS
from tillstream.sources.tables import TABLE_SCHEMAS

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
NEW_YEAR = 1_704_067_200_000
FEED_START = NEW_YEAR + 77 * DAY

STORE_IDS = ["S1", "S2", "s2", " S3", "S9"]
CARD_NUMBERS = [f"{number:010d}" for number in range(24)] + [""]
ITEM_CODES = [str(number) for number in range(8, 30)] + ["é", "😀", "～", ""]
WORDS = [
    "tea",
    "Tea",
    "tea,",
    "",
    "",
    "a\tb",
    "x\ny",
    "\u00e9",
    "e\u0301",
    "no\u00a0break",
    "w" * 500,
]
FILE_NAMES = ["_hidden.json", "b c+d%20.json", "a:[1]*.json.gz", "zoë.json"]

MALFORMED_PAYLOADS = [
    "",
    "  ",
    "till restarted",
    "{}",
    "[]",
    "17",
    "null",
    '[{"InvoiceNumber":"1"},{"InvoiceNumber":"2"}]',
    '{"InvoiceNumber":"3","TotalAmount":1.',
    '{"InvoiceNumber":"3","DeliveryAddress":{"City":tru},"StoreID":"S1"}',
    '{"InvoiceNumber":"3","InvoiceLineItems":[{"ItemCode":"8"},{"ItemCode":"',
    '{"InvoiceNumber":4,"TotalAmount":"12.5","CreatedTime":"noon","InvoiceLineItems":[{"ItemQty":1}]}',
    '{"InvoiceNumber":"5","NumberOfItems":1.5,"InvoiceLineItems":[{"ItemCode":"8","ItemQty":4000000000}]}',
    '{"InvoiceNumber":"6","storeid":"S1","Gift":true,"Tags":["a"],"InvoiceLineItems":[{"Off":null},{}]}',
]
# These change a field's type. They are left out of the invoice files, where they would break array type inference.
SCHEMA_DRIFT_PAYLOADS = [
    '{"InvoiceNumber":"7","DeliveryAddress":"see note","InvoiceLineItems":[3,{"ItemCode":"9","itemqty":2},"x"]}',
    '{"InvoiceNumber":"8","DeliveryAddress":{"Floor":2,"CITY":"x"},"InvoiceLineItems":{"ItemCode":"9"}}',
    '{"InvoiceNumber":"9","DeliveryAddress":[],"CESS":{"a":1},"InvoiceLineItems":[[1],null]}',
]
# Formatting defects from legacy POS terminals, each embedded in an otherwise valid invoice.
LEGACY_POS_PAYLOADS = [
    f'{{"invoiceNUMBER":1.50,{defect},"InvoiceLineItems":[null,{{"ITEMQTY":"2","itemprice":"-1e2"}}]}}'
    for defect in (
        *(
            f'"TotalAmount":{value}'
            for value in ('"1.5"', '" 1.5"', '"01"', '"1."', '"NaN"', "true", '["|1"]')
        ),
        *(
            f'"NumberOfItems":{value}'
            for value in ('"-3"', "2.0", '"2e0"', '"2147483648"', '"3\\n"')
        ),
        *(
            f'"CreatedTime":"2024-02-{time}"'
            for time in ("29T23:59:59.999-03:30", "30T00:00:00Z", "01T24:00:00Z")
        ),
        '"CreatedTime":"2024-02-01T00:00:00"',
        '"StoreID":null,"storeid":"x","posid":"a","POSID":"b","cashierid":"c"',
        '"StoreID":{"a|":[1,"|\\"2|",true]},"PosID":"{|}","CashierID":false',
        '"DeliveryAddress":"{\\"City\\":\\"Ash\\"}"',
        '"deliveryaddress":{"city":"Ash","PinCode":1e3}',
    )
]


def to_utc_datetime(epoch_ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(
        milliseconds=epoch_ms
    )


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    archive = _generate_invoices(rng, 420, NEW_YEAR + 49 * DAY, 35)
    feed = _generate_invoices(rng, 180, FEED_START, 2) + archive[:20]
    for non_finite, invoice in zip((math.nan, math.inf, -math.inf), archive[20:]):
        archive.append(
            {**invoice, "TotalAmount": non_finite, "CESS": non_finite, "StoreID": "S9"}
        )
    return {
        "invoices": archive,
        "invoice_ledger": _generate_ledger(rng, archive),
        "invoice_topic": _generate_topic_records(rng, feed),
        "invoice_files": _generate_invoice_files(rng, feed),
        "card_files": _generate_card_files(rng),
        "text_lines": [
            {
                "line_id": line_id,
                "sent_at": _maybe_replace(
                    rng, to_utc_datetime(FEED_START + rng.randrange(40) * 6 * HOUR)
                ),
                "line_text": _maybe_replace(rng, _random_sentence(rng)),
            }
            for line_id in range(200)
        ],
        "documents": [
            {"doc_id": doc_id, "text": _maybe_replace(rng, _random_sentence(rng))}
            for doc_id in range(40)
        ],
        "stores": [
            {
                "StoreID": store_id,
                "storename": f"Store {store_id}",
                "storeformat": store_format,
            }
            for store_id, store_format in (
                ("S1", "MALL"),
                ("S2", None),
                ("S3", "STREET"),
                ("S4", "MALL"),
            )
        ],
        "products": [
            {
                "ItemCode": code,
                "ItemDescription": f"thing {code}",
                "listprice": _maybe_replace(rng, 900.0),
            }
            for code in ITEM_CODES[:-6]
        ],
        "invoice_quarantine": _generate_topic_records(
            rng, feed[:30], LEGACY_POS_PAYLOADS
        ),
    }


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], files: int = 3
) -> str:
    """Write each table as a directory of ``files`` Parquet files, with all field names lowercased."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_schema = to_arrow_schema(
            StructType.fromJson(_lowercase_field_names(schema.jsonValue()))
        )
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(files):
            rows = _lowercase_keys(tables.get(name, [])[part::files])
            pq.write_table(
                pa.Table.from_pylist(rows, arrow_schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)


def _lowercase_field_names(node):
    if isinstance(node, dict):
        return {
            key: value.lower() if key == "name" else _lowercase_field_names(value)
            for key, value in node.items()
        }
    return (
        [_lowercase_field_names(item) for item in node]
        if isinstance(node, list)
        else node
    )


def _lowercase_keys(node):
    if isinstance(node, dict):
        return {key.lower(): _lowercase_keys(value) for key, value in node.items()}
    return [_lowercase_keys(item) for item in node] if isinstance(node, list) else node


def _maybe_replace(rng: random.Random, value, replacement=None):
    return value if rng.random() > 0.07 else replacement


def _skewed_choice(rng: random.Random, values: list):
    """Return the first value with 35% probability, otherwise sample uniformly from all values."""
    return values[0] if rng.random() < 0.35 else rng.choice(values)


def _random_sentence(rng: random.Random) -> str:
    return " ".join(
        _skewed_choice(rng, WORDS + ITEM_CODES) for _ in range(rng.randrange(12))
    )


def _generate_invoices(
    rng: random.Random, count: int, start_ms: int, days: int
) -> list[dict]:
    invoice_numbers = [str(number) for number in range(90, 90 + count)]
    invoices = [
        _generate_invoice(rng, invoice_numbers, start_ms, days)
        for _ in range(count * 3 // 4)
    ]
    complete_invoice = next(
        row
        for row in invoices
        if None not in row.values() and row["CreatedTime"] > start_ms
    )
    invoices += [
        copy.deepcopy(_skewed_choice(rng, [complete_invoice, *invoices]))
        for _ in range(count // 4)
    ]
    rng.shuffle(invoices)
    return invoices


def _generate_invoice(
    rng: random.Random, invoice_numbers: list[str], start_ms: int, days: int
) -> dict:
    items = [
        _maybe_replace(rng, _generate_line_item(rng)) for _ in range(rng.randrange(5))
    ]
    total = float(sum(item["TotalValue"] or 0 for item in items if item))
    # Use 10-minute steps so that gaps of exactly 10, 30 and 60 minutes are common.
    time_ms = (
        start_ms
        + rng.randrange(days) * DAY
        + rng.randrange(-9, 15) * 10 * MINUTE
        + _maybe_replace(rng, 0, 1)
    )
    address = {
        "AddressLine": 'The "Old" Mill,\n1\tLane \\ ü',
        "City": _maybe_replace(rng, rng.choice(["Ash", "ash", "Elm"])),
        "State": _maybe_replace(rng, "North"),
        "PinCode": _maybe_replace(rng, rng.choice(["001", "1"])),
        "ContactNumber": _maybe_replace(
            rng, f"555{rng.randrange(1500)}", rng.choice(["", None])
        ),
    }
    fields = {
        "InvoiceNumber": _maybe_replace(
            rng, rng.choice(invoice_numbers), invoice_numbers[0]
        ),
        "CreatedTime": _maybe_replace(
            rng,
            time_ms,
            rng.choice([0, -5, time_ms // 1000, time_ms * 1000, 2**63 - 1]),
        ),
        "StoreID": _skewed_choice(rng, STORE_IDS),
        "PosID": _skewed_choice(rng, ["P1", "P2"]),
        "CashierID": rng.choice(["C1", "C2", ""]),
        "CustomerType": rng.choice(["PRIME", "NONPRIME"]),
        "CustomerCardNo": _skewed_choice(rng, CARD_NUMBERS[1:] + CARD_NUMBERS[:1]),
        "TotalAmount": _maybe_replace(
            rng, total, rng.choice([total + 1, 25_000_000.5])
        ),
        "NumberOfItems": _maybe_replace(rng, len(items), 7),
        "PaymentMethod": rng.choice(["CARD", "CASH", "card"]),
        "CGST": _maybe_replace(rng, total * 0.025, 1.0),
        "SGST": total * 0.025,
        "CESS": total * 0.00125,
        "DeliveryType": rng.choice(["TAKEAWAY", "HOME-DELIVERY"]),
        "DeliveryAddress": rng.choice([address, None]),
        "InvoiceLineItems": items,
    }
    return {name: _maybe_replace(rng, value) for name, value in fields.items()}


def _generate_line_item(rng: random.Random) -> dict:
    price = rng.choice([250.0, 250.0, 900.5])
    quantity = rng.choice([1, 1, 2, 20, -1])
    fields = {
        "ItemCode": _skewed_choice(rng, ITEM_CODES),
        "ItemDescription": _random_sentence(rng),
        "ItemPrice": price,
        "ItemQty": quantity,
        "TotalValue": _maybe_replace(rng, price * quantity, 3.0),
    }
    return {name: _maybe_replace(rng, value) for name, value in fields.items()}


def _generate_ledger(rng: random.Random, invoices: list[dict]) -> list[dict]:
    rows = []
    for invoice in invoices:
        overrides = rng.choice(
            [
                {"CashierID": None},
                {"CGST": 0.5, "PosID": "p1"},
                {"NumberOfItems": 2**40},
            ]
        )
        row = {name: invoice[name] for name in INVOICE_SCALARS.names} | _maybe_replace(
            rng, {}, overrides
        )
        rows += [row] * _maybe_replace(rng, 1, rng.choice([0, 2]))
    return rows


def _generate_payloads(rng: random.Random, invoices: list[dict]) -> list[str]:
    payloads = []
    for invoice in invoices:
        fields = [
            (name, value)
            for name, value in invoice.items()
            if value is not None or rng.random() < 0.5
        ]
        rng.shuffle(fields)
        payloads += [
            json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)
        ] * _maybe_replace(rng, 1, 0)
    return payloads + MALFORMED_PAYLOADS


def _generate_topic_records(
    rng: random.Random, invoices: list[dict], extra_payloads: Sequence[str] = ()
) -> list[dict]:
    values = [
        *map(
            str.encode,
            [
                *_generate_payloads(rng, invoices),
                *SCHEMA_DRIFT_PAYLOADS,
                *extra_payloads,
            ],
        ),
        None,
        b"\x01\xff\xfe{",
    ]
    rng.shuffle(values)
    offsets, records = {0: 2**33, 1: 0, 7: 500}, []
    for value in values:
        partition = _skewed_choice(rng, list(offsets))
        offsets[partition] += _maybe_replace(rng, 1, rng.choice([2, 40]))
        record_time = to_utc_datetime(FEED_START + rng.randrange(-4, 28) * 12 * HOUR)
        records.append(
            {
                "record_value": value,
                "topic": "invoices",
                "partition_no": partition,
                "record_offset": offsets[partition],
                "record_time": record_time,
                "record_time_type": 0,
            }
        )
    return records


def _build_file_rows(
    files: dict[str, list[str]], arrival_times: list[int]
) -> list[dict]:
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "landed_at": to_utc_datetime(arrival_ms + line_no // 20),
            "line_text": text,
        }
        for (name, lines), arrival_ms in zip(files.items(), arrival_times)
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_invoice_files(rng: random.Random, invoices: list[dict]) -> list[dict]:
    nearly_sorted = sorted(
        invoices,
        key=lambda invoice: (invoice["CreatedTime"] or 0) + _maybe_replace(rng, 0, DAY),
    )
    lines = _generate_payloads(rng, nearly_sorted)
    lines_per_file = len(lines) // len(FILE_NAMES) + 1
    files = {
        name: lines[i * lines_per_file : (i + 1) * lines_per_file]
        for i, name in enumerate(FILE_NAMES)
    }
    files["blank.json"] = ["", " "]
    return _build_file_rows(
        files, [FEED_START + days * DAY for days in (1, 7, 7, 9, 2)]
    )


def _generate_card_files(rng: random.Random) -> list[dict]:
    def generate_line() -> str:
        fields = [
            _skewed_choice(rng, CARD_NUMBERS[1:]),
            rng.choice(["PRIME", "NONPRIME", "NONPRIME", "prime", ""]),
            _maybe_replace(
                rng,
                str(NEW_YEAR + rng.randrange(40, 90) * DAY),
                rng.choice(["soon", "-5", "9" * 19, ""]),
            ),
            rng.choice(['"Doe, J"', r'"J \"Jo\" Doe"', " Roe ", '""', "Zoë"]),
            rng.choice(["Ash", ""]),
            "extra",
        ]
        return _maybe_replace(
            rng, ",".join(fields[: _maybe_replace(rng, 5, rng.choice([3, 6]))]), " "
        )

    header = "CustomerCardNo,CustomerType,ChangedTime,HolderName,City"
    files = {
        name: [header, *(generate_line() for _ in range(size))]
        for name, size in ((".a b.csv", 90), ("c.csv", 20))
    }
    files["empty.csv"] = [header]
    return _build_file_rows(files, [FEED_START] * 3)
