"""Explicit schemas for all input tables. Input schemas are never inferred from the data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def record(**fields: DataType) -> StructType:
    """Build a struct type in which every field is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
MONEY = record(value=TEXT)
FLAT_MONEY = DecimalType(10, 2)
FORM = ArrayType(record(label=TEXT, value=TEXT))
OPTIONS = ArrayType(record(option_name=TEXT, value=TEXT))

BILLING_ADDRESS = record(
    first_name=TEXT,
    last_name=TEXT,
    address1=TEXT,
    address2=TEXT,
    city=TEXT,
    state=TEXT,
    country_code=TEXT,
    postal_code=TEXT,
    phone=TEXT,
)

LINE_ITEM = record(
    id=TEXT,
    variant_id=TEXT,
    sku=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    quantity=INT,
    unit_price_paid=MONEY,
    image_url=TEXT,
    line_item_type=TEXT,
    variant_options=OPTIONS,
    customizations=FORM,
)

ORDER_DOCS = record(
    order_id=TEXT,
    order_number=TEXT,
    created_on=TIME,
    modified_on=TIME,
    fulfilled_on=TIME,
    channel=TEXT,
    channel_name=TEXT,
    testmode=FLAG,
    customer_email=TEXT,
    fulfillment_status=TEXT,
    external_order_reference=TEXT,
    price_tax_interpretation=TEXT,
    billing_address=BILLING_ADDRESS,
    subtotal=MONEY,
    shipping_total=MONEY,
    discount_total=MONEY,
    tax_total=MONEY,
    refunded_total=MONEY,
    grand_total=MONEY,
    line_items=ArrayType(LINE_ITEM),
)

# Column specs for the flat table. An integer denotes a string column with that maximum length.
_FLAT_COLUMNS: dict[str, DataType | int] = {
    "id": 24,
    "order_number": 20,
    "created_on": TIME,
    "modified_on": TIME,
    "channel": 20,
    "testmode": FLAG,
    "customer_email": 255,
    "billing_first_name": 50,
    "billing_last_name": 50,
    "billing_address1": 255,
    "billing_address2": 255,
    "billing_city": 100,
    "billing_state": 20,
    "billing_country_code": 20,
    "billing_postal_code": 20,
    "billing_phone": 20,
    "fulfillment_status": 20,
    "line_item_id": 24,
    "variant_id": 36,
    "variant_options": TEXT,
    "sku": 20,
    "product_id": 24,
    "product_name": 255,
    "quantity": INT,
    "unit_price_paid": FLAT_MONEY,
    "image_url": 255,
    "line_item_type": 20,
    "customizations": TEXT,
    "subtotal": FLAT_MONEY,
    "shipping_total": FLAT_MONEY,
    "discount_total": FLAT_MONEY,
    "tax_total": FLAT_MONEY,
    "refunded_total": FLAT_MONEY,
    "grand_total": FLAT_MONEY,
    "channel_name": 50,
    "external_order_reference": 50,
    "fulfilled_on": TIME,
    "price_tax_interpretation": 20,
}
TEXT_LIMITS = {
    name: spec for name, spec in _FLAT_COLUMNS.items() if isinstance(spec, int)
}
ORDER_LINES = record(**{**_FLAT_COLUMNS, **dict.fromkeys(TEXT_LIMITS, TEXT)})

PAYMENT_DOCS = record(
    payment_id=TEXT,
    created_on=TIME,
    modified_on=TIME,
    sales_order_id=TEXT,
    customer_email=TEXT,
    total=MONEY,
    total_taxes=MONEY,
    total_net_payment=MONEY,
    voided=FLAG,
    payment_gateway_error=TEXT,
    discounts=ArrayType(record(amount=MONEY)),
    payments=ArrayType(
        record(
            amount=MONEY,
            credit_card_type=TEXT,
            provider=TEXT,
            paid_on=TEXT,
            external_transaction_id=TEXT,
            processing_fees=ArrayType(record(amount=MONEY)),
        )
    ),
)

BALANCE_TXNS = record(
    id=TEXT,
    created=LONG,
    available_on=LONG,
    description=TEXT,
    amount=LONG,
    fee=LONG,
    reporting_category=TEXT,
    txn_type=TEXT,
    source_id=TEXT,
)

APPOINTMENTS = record(
    id=TEXT,
    saved_at=TIME,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone=TEXT,
    datetime=TEXT,
    date_text=TEXT,
    start_time=TEXT,
    end_time=TEXT,
    type_name=TEXT,
    price=TEXT,
    amount_paid=TEXT,
    paid=TEXT,
    forms=ArrayType(record(values=ArrayType(record(name=TEXT, value=TEXT)))),
)

ORDER_HOOKS = record(delivery_id=LONG, received_at=TIME, body=TEXT)
SCHEDULE_HOOKS = record(
    delivery_id=LONG, received_at=TIME, is_base64_encoded=FLAG, body=TEXT
)
API_PAGES = record(
    page_id=LONG, feed=TEXT, fetched_at=TIME, page_url=TEXT, http_status=INT, body=TEXT
)
SHEET_ROWS = record(
    row_id=LONG,
    workbook=TEXT,
    report_year=INT,
    worksheet=TEXT,
    tab_no=INT,
    cells=ArrayType(TEXT),
)

TABLES = {
    "order_docs": ORDER_DOCS,
    "order_lines": ORDER_LINES,
    "order_hooks": ORDER_HOOKS,
    "api_pages": API_PAGES,
    "payment_docs": PAYMENT_DOCS,
    "balance_txns": BALANCE_TXNS,
    "appointments": APPOINTMENTS,
    "schedule_hooks": SCHEDULE_HOOKS,
    "sheet_rows": SHEET_ROWS,
}
