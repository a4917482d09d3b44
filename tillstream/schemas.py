"""Schemas for invoices, flattened line items, topic records and captured files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BYTES, INSTANT = BinaryType(), TimestampType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by the given nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def as_schema(schema: StructType | str) -> StructType:
    """Parse ``schema`` if it is a DDL string; otherwise return it unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def project_schema(schema: StructType, *paths: str) -> StructType:
    """Prune ``schema`` to the dotted ``paths``, ordering fields by first occurrence.

    Paths can traverse arrays, as in ``InvoiceLineItems.ItemCode``. Parsing JSON with a pruned
    schema skips the other values instead of converting them.
    """
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)

    def prune_type(data_type: DataType, subpaths: list[str]) -> DataType:
        if "" in subpaths:
            return data_type
        if isinstance(data_type, ArrayType):
            return ArrayType(prune_type(data_type.elementType, subpaths))
        return project_schema(data_type, *subpaths)

    return StructType(
        [
            StructField(name, prune_type(schema[name].dataType, subpaths))
            for name, subpaths in subpaths_by_field.items()
        ]
    )


def with_leaf_types(data_type: DataType, other: DataType | None) -> DataType:
    """Replace each leaf type in ``data_type`` with the atomic type at the same path in ``other``, if any."""
    if isinstance(data_type, StructType):
        other_types = (
            {field.name: field.dataType for field in other}
            if isinstance(other, StructType)
            else {}
        )
        return build_struct(
            **{
                field.name: with_leaf_types(field.dataType, other_types.get(field.name))
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(
            with_leaf_types(data_type.elementType, getattr(other, "elementType", None))
        )
    return other if isinstance(other, AtomicType) else data_type


# Field names, types and order match the invoice JSON that the tills send.
ADDRESS = build_struct(
    AddressLine=TEXT, City=TEXT, State=TEXT, PinCode=TEXT, ContactNumber=TEXT
)
LINE_ITEM = build_struct(
    ItemCode=TEXT,
    ItemDescription=TEXT,
    ItemPrice=DOUBLE,
    ItemQty=INT,
    TotalValue=DOUBLE,
)
INVOICE_SCALARS = build_struct(
    InvoiceNumber=TEXT,
    CreatedTime=LONG,
    StoreID=TEXT,
    PosID=TEXT,
    CashierID=TEXT,
    CustomerType=TEXT,
    CustomerCardNo=TEXT,
    TotalAmount=DOUBLE,
    NumberOfItems=INT,
    PaymentMethod=TEXT,
    CGST=DOUBLE,
    SGST=DOUBLE,
    CESS=DOUBLE,
    DeliveryType=TEXT,
)
INVOICE = build_struct(
    INVOICE_SCALARS, DeliveryAddress=ADDRESS, InvoiceLineItems=ArrayType(LINE_ITEM)
)

# The invoice schema extended with the additional fields that newer tills send.
WIDE_INVOICE = build_struct(
    INVOICE_SCALARS,
    DeliveryAddress=build_struct(ADDRESS, Floor=INT),
    InvoiceLineItems=ArrayType(build_struct(LINE_ITEM, Discount=DOUBLE)),
    TaxableAmount=DOUBLE,
    CouponCode=TEXT,
    GiftWrap=BooleanType(),
)

# Invoice and address fields repeated on every flattened line item, in output order.
LINE_HEADER = (
    "InvoiceNumber",
    "CreatedTime",
    "StoreID",
    "PosID",
    "CustomerType",
    "PaymentMethod",
    "DeliveryType",
)
LINE_ADDRESS = ("City", "State", "PinCode")
FLAT_LINE = build_struct(
    project_schema(INVOICE, *LINE_HEADER),
    project_schema(ADDRESS, *LINE_ADDRESS),
    LINE_ITEM,
)

TOPIC_RECORD = build_struct(
    record_key=BYTES,
    record_value=BYTES,
    topic=TEXT,
    partition_no=LONG,
    record_offset=LONG,
    record_time=INSTANT,
    record_time_type=INT,
)
RECORD_POSITION = ("partition_no", "record_offset")
QUARANTINED_RECORD = project_schema(
    TOPIC_RECORD, *RECORD_POSITION, "record_time", "record_value"
)

FILE_LINE = build_struct(
    file_name=TEXT, line_no=LONG, landed_at=INSTANT, line_text=TEXT
)
LINE_POSITION = ("file_name", "line_no")

# Columns of a card register export, in header order.
CARD_LINE = build_struct(
    CustomerCardNo=TEXT, CustomerType=TEXT, ChangedTime=TEXT, HolderName=TEXT, City=TEXT
)
