"""Table layouts of the trip lake and the trip warehouse.

One spec per table drives the casts of the fact load, the column-domain
checks and the empty-table DDL, so the rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw trip records as delivered in monthly source files (names as stored).
RAW_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("Airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
]
MONTH_COLUMN = "source_month"
RAW_NAMES: list[str] = [n for n, _ in RAW_COLUMNS]
RAW_NAMES_WITH_MONTH: list[str] = RAW_NAMES + [MONTH_COLUMN]
_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """StructType of (name, type name) pairs, every field nullable."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


RAW_SCHEMA = struct_of(RAW_COLUMNS + [(MONTH_COLUMN, "string")])

# Raw column -> (fact column, fact type). Columns not listed are dropped by the load.
RAW_TO_FACT: list[tuple[str, str, str]] = [
    ("VendorID", "vendor_id", "int"),
    ("RatecodeID", "rate_code_id", "int"),
    ("payment_type", "payment_type_id", "int"),
    ("PULocationID", "pickup_location_id", "int"),
    ("DOLocationID", "dropoff_location_id", "int"),
    ("tpep_pickup_datetime", "pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance", "float"),
    ("fare_amount", "fare_amount", "float"),
    ("extra", "extra", "float"),
    ("mta_tax", "mta_tax", "float"),
    ("tip_amount", "tip_amount", "float"),
    ("tolls_amount", "tolls_amount", "float"),
    ("improvement_surcharge", "improvement_surcharge", "float"),
    ("total_amount", "total_amount", "float"),
    ("congestion_surcharge", "congestion_surcharge", "float"),
    ("Airport_fee", "airport_fee", "float"),
]
FACT_NAMES: list[str] = [f for _, f, _ in RAW_TO_FACT]
FACT_COLUMNS: list[tuple[str, str]] = [("trip_id", "bigint")] + [(f, t) for _, f, t in RAW_TO_FACT]


@dataclass(frozen=True)
class Column:
    """One warehouse column: name, Spark type name and optional VARCHAR length."""

    name: str
    type: str
    length: int | None = None  # VARCHAR(n) limit in characters


@dataclass(frozen=True)
class ForeignKey:
    """A column that must hold a key of a parent table (NULL passes)."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: columns, primary key and references; drives DDL, casts and checks."""

    name: str
    columns: tuple[Column, ...]
    key: str
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        """Column list for CREATE TABLE; VARCHAR(n) keeps the declared limit."""
        parts = []
        for c in self.columns:
            t = f"varchar({c.length})" if c.length else c.type
            parts.append(f"{c.name} {t}")
        return ", ".join(parts)

    @property
    def spark_schema(self) -> T.StructType:
        return struct_of([(c.name, c.type) for c in self.columns])


VENDOR = TableSpec("vendor", (Column("vendor_id", "int"), Column("vendor_name", "string", 50)), "vendor_id")
RATECODE = TableSpec("ratecode", (Column("rate_code_id", "int"), Column("rate_name", "string", 50)), "rate_code_id")
PAYMENT = TableSpec(
    "payment", (Column("payment_type_id", "int"), Column("payment_name", "string", 50)), "payment_type_id"
)
BOROUGH = TableSpec("borough", (Column("borough_id", "int"), Column("borough_name", "string", 50)), "borough_id")
LOCATION = TableSpec(
    "location_table",
    (
        Column("pulocation_id", "int"),
        Column("zone_name", "string", 100),
        Column("service_zone", "string", 50),
        Column("borough_id", "int"),
    ),
    "pulocation_id",
    (ForeignKey("borough_id", "borough", "borough_id"),),
)
TRIPS = TableSpec(
    "trips",
    tuple(Column(n, t) for n, t in FACT_COLUMNS),
    "trip_id",
    (
        ForeignKey("vendor_id", "vendor", "vendor_id"),
        ForeignKey("rate_code_id", "ratecode", "rate_code_id"),
        ForeignKey("payment_type_id", "payment", "payment_type_id"),
        ForeignKey("pickup_location_id", "location_table", "pulocation_id"),
        ForeignKey("dropoff_location_id", "location_table", "pulocation_id"),
    ),
)
DIMENSIONS: tuple[TableSpec, ...] = (VENDOR, RATECODE, PAYMENT, BOROUGH, LOCATION)
WAREHOUSE: dict[str, TableSpec] = {t.name: t for t in DIMENSIONS + (TRIPS,)}

# Foreign keys of the raw trip records, checked before the fact load: raw column ->
# (code-list table, its key column).
RAW_FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("VendorID", "vendor_codes", "vendor_id"),
    ("RatecodeID", "rate_codes", "rate_code_id"),
    ("payment_type", "payment_codes", "payment_type_id"),
    ("PULocationID", "zone_lookup", "LocationID"),
    ("DOLocationID", "zone_lookup", "LocationID"),
]

# The published code lists of the trip data dictionary, used to seed a warehouse
# when no code-list tables are supplied.
DEFAULT_VENDOR_CODES = [
    (1, "Creative Mobile Technologies, LLC"),
    (2, "Curb Mobility, LLC"),
    (6, "Myle Technologies Inc"),
    (7, "Helix"),
]
DEFAULT_RATE_CODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (99, "Null/unknown"),
]
DEFAULT_PAYMENT_CODES = [
    (0, "Flex Fare trip"),
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]
