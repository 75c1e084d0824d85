"""Declared schemas of the wholesaler tables and typed, lazy reads of them.

Every table is read with its declared schema, never an inferred one, so a
file with a missing or retyped column cannot silently change a result.
Tables live under one folder as ``<folder>/<table>.parquet`` (a file or a
folder of part files).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _TYPES[name]


def _schema(ddl: str) -> T.StructType:
    """A schema from ``name type, ...`` text (flat columns only; no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_name = part.split()
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


# Current layout of every table: ids bigint, quantities int, money decimal(10,2),
# dates date, request times timestamp, everything else string.
SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(
        "company_id bigint, name string, address string, phone string, email string, "
        "specialization string"
    ),
    "suppliers": _schema(
        "supplier_id bigint, name string, address string, phone string, email string, "
        "contact_person string"
    ),
    "medicines": _schema(
        "id bigint, name string, description string, company_id bigint, "
        "production_date date, expiry_date date, price decimal(10,2)"
    ),
    "medicine_suppliers": _schema(
        "medicine_id bigint, supplier_id bigint, supply_price decimal(10,2)"
    ),
    "inventory": _schema(
        "medicine_id bigint, medicine_name string, category string, current_stock int, "
        "expiry_date date, status string, total_quantity int, supplier_id bigint"
    ),
    "medicine_batches": _schema(
        "batch_id bigint, medicine_id bigint, warehouse_id bigint, batch_number string, "
        "production_date date, expiry_date date, quantity int, max_capacity int"
    ),
    "users": _schema(
        "user_id bigint, username string, email string, full_name string, role string, "
        "reward_points bigint"
    ),
    "pharmacies": _schema(
        "id bigint, name string, address string, phone string, email string, "
        "social_media string, website string, delivery_service string, "
        "license_number string, operating_hours string, established_date date"
    ),
    "purchase_orders": _schema(
        "order_id bigint, user_id bigint, pharmacy_id bigint, supplier_id bigint, "
        "order_date date, total_amount decimal(10,2)"
    ),
    "order_items": _schema(
        "order_item_id bigint, order_id bigint, medicine_id bigint, quantity int, "
        "unit_price decimal(10,2)"
    ),
    "invoices": _schema(
        "invoice_id bigint, order_id bigint, invoice_date date, total_amount decimal(10,2), "
        "payment_status string"
    ),
    "api_requests": _schema(
        "request_id string, seq bigint, ts timestamp, received_at timestamp, user_id bigint, "
        "client string, method string, path string, content_type string, body string"
    ),
}

# Tables that the application writes as it runs; api_requests is the input log.
STATE_TABLES: tuple[str, ...] = (
    "companies",
    "suppliers",
    "medicines",
    "medicine_suppliers",
    "inventory",
    "medicine_batches",
    "users",
    "pharmacies",
    "purchase_orders",
    "order_items",
    "invoices",
)

ALL_TABLES: tuple[str, ...] = STATE_TABLES + ("api_requests",)

# Tables derived by the application's own effects (empty until they are first stored).
DERIVED_SCHEMAS: dict[str, T.StructType] = {
    "donations": _schema(
        "donation_id bigint, invoice_id bigint, donation_amount decimal(18,2), "
        "donation_date timestamp"
    ),
    "reward_points": _schema(
        "reward_point_id bigint, user_id bigint, order_id bigint, points_earned bigint, "
        "points_redeemed bigint, transaction_date timestamp"
    ),
    "medicine_alerts": _schema(
        "alert_id bigint, medicine_id bigint, alert_date timestamp, quantity int, "
        "alert_message string"
    ),
}


# Rows that no request of the log created count as created before all of them.
GIVEN = -1


def created_seq(table: DataFrame) -> Column:
    """The ``seq`` of the request that creates a row, where the table tells; else the row was there before the log."""
    return F.coalesce(F.col("created_seq"), F.lit(GIVEN)) if "created_seq" in table.columns else F.lit(GIVEN)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``strict`` the stored (footer) schema is compared with the declared
    one first and any missing or retyped column raises ``SchemaMismatch``.
    """
    schema = SCHEMAS.get(name) or DERIVED_SCHEMAS[name]
    path = table_path(folder, name)
    if strict:
        check_stored_schema(spark, path, name, schema)
    return spark.read.schema(schema).parquet(path)


def check_stored_schema(spark: SparkSession, path: str, name: str, schema: T.StructType) -> None:
    """Compare the schema of every part file with the declared one; Spark alone would read one part's."""
    with ThreadPoolExecutor(16) as pool:
        parts = pool.map(lambda file: spark.read.parquet(file).schema, spark.read.schema(schema).parquet(path).inputFiles())
    problems = sorted({problem for part in parts for problem in schema_problems(part, name, schema)})
    if problems:
        raise SchemaMismatch("; ".join(problems))


def schema_problems(part: T.StructType, name: str, schema: T.StructType) -> list[str]:
    """Declared columns that a part file lacks or holds with another type."""
    stored = {f.name: f.dataType for f in part.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"{name}.{field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{name}.{field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def is_stored(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether ``folder`` holds the table, on whatever file system it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_derived_table(spark: SparkSession, folder: str | None, name: str) -> DataFrame:
    """A table of the application's own effects: as stored, or empty where it is not stored yet."""
    if folder is not None and is_stored(spark, folder, name):
        return read_table(spark, folder, name)
    return empty_table(spark, name)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    schema = SCHEMAS.get(name) or DERIVED_SCHEMAS[name]
    return spark.createDataFrame([], schema)


class Tables(Mapping):
    """An immutable bundle of named DataFrames, loaded lazily from a folder.

    ``t.inventory`` or ``t["inventory"]`` reads the table on first use.
    ``t.replace(inventory=df)`` returns a new bundle with that table swapped,
    which is how changes are expressed: no table is modified in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        strict: bool = False,
    ):
        self._spark = spark
        self._folder = folder
        self._strict = strict
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._folder is not None and name in SCHEMAS:
                self._frames[name] = read_table(self._spark, self._folder, name, self._strict)
            elif name in DERIVED_SCHEMAS:
                self._frames[name] = read_derived_table(self._spark, self._folder, name)
            else:
                raise KeyError(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self):
        names = set(self._frames)
        if self._folder is not None:
            names |= set(SCHEMAS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def replace(self, **changes: DataFrame) -> "Tables":
        frames = {n: self[n] for n in self._frames}
        frames.update(changes)
        return Tables(self._spark, self._folder, frames, self._strict)

    def select(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def load_tables(spark: SparkSession, folder: str, strict: bool = False) -> Tables:
    """Typed, lazy bundle of every table under ``folder``."""
    return Tables(spark, folder, strict=strict)
