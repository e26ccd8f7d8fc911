"""Input schema definitions and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE, BOOLEAN = DoubleType(), BooleanType()
DATE, CLOCK_TIME = DateType(), TimestampNTZType()


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns or types do not match the declared schema."""


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return `df` in the declared column order, or raise `SchemaMismatch` listing every difference.

    Names and types must match, including nested fields. Nullability is ignored because it is not
    preserved when reading files.
    """
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name}: declared {expected.get(name, 'absent')}, found {actual.get(name, 'absent')}"
        for name in {**expected, **actual}
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
    return df.to(schema)


_ORDER_FIELDS = {
    "order_id": BIGINT,
    "customer_id": TEXT,
    "rep_name": TEXT,
    "department": TEXT,
    "product": TEXT,
    "amount": DOUBLE,
    "order_ts": TEXT,
    "ship_ts": TEXT,
    "delivered_ts": TEXT,
}

RAW_ORDERS = record(**_ORDER_FIELDS)

ORDER_UPDATES = record(
    update_id=BIGINT, **_ORDER_FIELDS, changed_at=CLOCK_TIME, batch_date=DATE
)

TRANSACTION_LINES = record(line_id=BIGINT, line=TEXT)

# Transaction line fields, in source feed order.
TRANSACTIONS = record(
    transaction_id=BIGINT,
    customer_id=BIGINT,
    product_id=BIGINT,
    product_name=TEXT,
    category=TEXT,
    price=DOUBLE,
    quantity=INT,
)

CASE_REPORTS = record(
    case_id=BIGINT,
    province=TEXT,
    city=TEXT,
    is_group=BOOLEAN,
    infection_case=TEXT,
    confirmed=TEXT,
    latitude=TEXT,
    longitude=TEXT,
)

FILE_LINES = record(file_name=TEXT, line_no=BIGINT, line=TEXT)

# Postal code CSV columns. Order and spelling follow the source header.
ZIPCODES = record(
    record_number=BIGINT,
    zipcode=INT,
    zip_code_type=TEXT,
    city=TEXT,
    state=TEXT,
    location_type=TEXT,
    lat=DOUBLE,
    long=DOUBLE,
    xaxis=INT,
    yaxis=DOUBLE,
    zaxis=DOUBLE,
    world_region=TEXT,
    country=TEXT,
    location_text=TEXT,
    location=TEXT,
    decommisioned=BOOLEAN,
    tax_returns_filed=TEXT,
    estimated_population=INT,
    total_wages=INT,
    notes=TEXT,
)

PERSON_NAME = record(firstname=TEXT, middlename=TEXT, lastname=TEXT)

PEOPLE = record(
    id=TEXT,
    firstname=TEXT,
    middlename=TEXT,
    lastname=TEXT,
    dob=TEXT,
    gender=TEXT,
    salary=BIGINT,
)

PEOPLE_NESTED = record(id=TEXT, person_name=PERSON_NAME, gender=TEXT, salary=INT)

CLUBS = record(
    clubs_name=TEXT,
    trophies_won=record(ucl=INT, premier=INT, europa=INT),
    players_famous=ArrayType(TEXT),
    position_this_season=INT,
)

LANGUAGE_PAIRS = record(field_1=TEXT, field_2=TEXT)

DOCUMENTS = record(doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT)
