"""Schema definitions for input tables and job output tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 2)
MONEY = DecimalType(22, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_schema(names: list[str]) -> StructType:
    return build_schema(**dict.fromkeys(names, TEXT))


# Order fields, as named by the vendor.
ORDER_FIELDS = [
    "uuid",  # order id
    "ddbh",  # order number
    "zfsj",  # payment time
    "cjsj",  # creation time
    "jqbh",  # machine code
    "extend2",  # "<product name>:<lane>"
    "extend5",  # product number
    "spzj",  # line item price
    "zfje",  # amount paid
    "ddzj",  # order total
    "spsl",  # quantity
    "showchzt",  # shipping status
]

# Stock entry fields, as named by the vendor.
STOCK_FIELDS = [
    "jqbh",  # machine code
    "spbh",  # product code
    "spmc",  # product name
    "kcsl",  # units in stock
    "kcrl",  # capacity
    "dwmc",  # site name
]

# Spreadsheet export columns, in positional order.
EXPORT_FIELDS = [
    "merchant_id",
    "merchant_name",
    "machine_code",
    "machine_name",
    "order_number",
    "cargo_lane",
    "product_number",
    "product_name",
    "commodity_price",
    "original_price",
    "discounted_price",
    "delivery_time",
    "shipping_status",
    "purchaser",
    "refund_time",
    "remarks",
    "refund_status",
    "tpt_number",
    "tp_order_no",
    "payment_amount",
    "payment_time",
    "quantity",
]

RAW_ORDER = _string_schema(ORDER_FIELDS)
RAW_STOCK_ENTRY = _string_schema(STOCK_FIELDS)
EXPORT_RECORD = _string_schema(EXPORT_FIELDS)

BOOK = build_schema(
    order_number=TEXT,
    payment_time=TIMESTAMP_NTZ,
    order_date=DATE,
    hour=INT,
    weekday=TEXT,
    machine_code=TEXT,
    location=TEXT,
    product_name=TEXT,
    product_number=TEXT,
    cargo_lane=TEXT,
    price_eur=PRICE,
    quantity=INT,
    shipping_status=TEXT,
    source_file=TEXT,
)
BOOK_COLUMNS = BOOK.fieldNames()

# The saved order book also tracks each row's lineage: its raw store key, or its export line number and
# the number of copies merged during deduplication.
SAVED_BOOK = build_schema(BOOK, order_key=TEXT, line_no=LONG, copies=LONG)
MACHINES = build_schema(machine_code=TEXT, location=TEXT, order_lines=LONG)
RAW_STORE = build_schema(build_schema(order_key=TEXT), RAW_ORDER, fetched_through=DATE)

STOCK = build_schema(
    machine_code=TEXT,
    product_code=TEXT,
    label=TEXT,
    product_name=TEXT,
    remaining=INT,
    capacity=INT,
)
STOCK_SNAPSHOT = build_schema(STOCK, sold7=LONG, refreshed_at=TIMESTAMP)

_INGESTION_METADATA = build_schema(
    arrival_id=LONG, batch_seq=LONG, fetched_at=TIMESTAMP
)
ORDER_FEED = build_schema(_INGESTION_METADATA, RAW_ORDER)
STOCK_FEED = build_schema(
    _INGESTION_METADATA, jqbh=TEXT, spbh=TEXT, spmc=TEXT, kcsl=INT, kcrl=INT, dwmc=TEXT
)

PAGES = build_schema(
    page_id=LONG, batch_seq=LONG, fetched_at=TIMESTAMP, page_no=INT, body=TEXT
)
ORDER_PAGES = build_schema(PAGES, request_id=LONG, window_start=DATE, window_end=DATE)

EXPORT_LINES = build_schema(source_file=TEXT, line_no=LONG, line_text=TEXT)
STORE_FILES = build_schema(file_name=TEXT, body=TEXT)
MACHINE_LOCATIONS = build_schema(machine_code=TEXT, location=TEXT)
PRODUCT_ALIASES = build_schema(product_name=TEXT, short_name=TEXT)

FRANCHISE_SALES = build_schema(
    sale_id=LONG,
    machine_code=TEXT,
    product_name=TEXT,
    payment_time=TIMESTAMP_NTZ,
    quantity=INT,
    shipping_status=TEXT,
)
FRANCHISE_STOCK = build_schema(
    reading_id=LONG, machine_code=TEXT, product_name=TEXT, stock_date=DATE, opening=INT
)

INPUT_TABLES = {
    "order_book": BOOK,
    "order_feed": ORDER_FEED,
    "order_pages": ORDER_PAGES,
    "raw_store": RAW_STORE,
    "store_files": STORE_FILES,
    "export_lines": EXPORT_LINES,
    "stock_feed": STOCK_FEED,
    "stock_pages": PAGES,
    "machine_locations": MACHINE_LOCATIONS,
    "product_aliases": PRODUCT_ALIASES,
    "franchise_sales": FRANCHISE_SALES,
    "franchise_stock": FRANCHISE_STOCK,
}
