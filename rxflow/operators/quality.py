"""Data quality: typed profile of every table, constraint violations and orphan rows.

Row-level checks (not-null, text length) are one projection and ``explode``
per table with no shuffle. Key checks group by the key first and only the
(few) duplicated keys are joined back, so the cost is one partial aggregate
per table rather than a window over the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxflow.functions.columns import folded
from rxflow.sources.tables import ALL_TABLES, SCHEMAS, STATE_TABLES, Tables

# Key columns per table (medicine_suppliers has a two-column key).
KEYS: dict[str, tuple[str, ...]] = {
    "companies": ("company_id",),
    "suppliers": ("supplier_id",),
    "medicines": ("id",),
    "medicine_suppliers": ("medicine_id", "supplier_id"),
    "inventory": ("medicine_id",),
    "medicine_batches": ("batch_id",),
    "users": ("user_id",),
    "pharmacies": ("id",),
    "purchase_orders": ("order_id",),
    "order_items": ("order_item_id",),
    "invoices": ("invoice_id",),
}

# Columns that must never be null, beyond the keys.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "suppliers": ("name",),
    "users": ("username",),
    "order_items": ("order_id", "medicine_id", "quantity"),
    "invoices": ("invoice_date", "total_amount"),
}

# Text length limits of the schema, in characters.
LENGTH_LIMITS: dict[str, int] = {
    "phone": 20,
    "status": 20,
    "username": 50,
    "role": 50,
    "category": 50,
    "batch_number": 50,
    "license_number": 50,
    "payment_status": 50,
    "address": 255,
    "social_media": 255,
    "website": 255,
}
DEFAULT_LENGTH_LIMIT = 100
UNLIMITED_TEXT = ("description",)

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("medicines", "company_id", "companies", "company_id"),
    ("medicine_suppliers", "medicine_id", "medicines", "id"),
    ("medicine_suppliers", "supplier_id", "suppliers", "supplier_id"),
    ("inventory", "medicine_id", "medicines", "id"),
    ("inventory", "supplier_id", "suppliers", "supplier_id"),
    ("medicine_batches", "medicine_id", "medicines", "id"),
    ("purchase_orders", "user_id", "users", "user_id"),
    ("purchase_orders", "pharmacy_id", "pharmacies", "id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("order_items", "order_id", "purchase_orders", "order_id"),
    ("order_items", "medicine_id", "medicines", "id"),
    ("invoices", "order_id", "purchase_orders", "order_id"),
)


def row_key(table: str) -> Column:
    """The row's key as text; both ids joined by '/' for the two-column key."""
    return F.concat_ws("/", *[F.col(c).cast("string") for c in KEYS[table]])


def length_limit(column: str) -> int | None:
    if column in UNLIMITED_TEXT:
        return None
    return LENGTH_LIMITS.get(column, DEFAULT_LENGTH_LIMIT)


def _row_rules(table: str, df: DataFrame) -> DataFrame | None:
    checks = []
    for c in NOT_NULL.get(table, ()):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"))))
    for field in SCHEMAS[table].fields:
        limit = length_limit(field.name)
        if isinstance(field.dataType, T.StringType) and limit is not None:
            checks.append(
                F.when(
                    F.length(F.col(field.name)) > limit,
                    F.struct(F.lit("too_long").alias("rule"), F.lit(field.name).alias("column_name")),
                )
            )
    if not checks:
        return None
    found = df.select(
        row_key(table).alias("row_key"),
        F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"),
    )
    return found.select(F.lit(table).alias("table_name"), "row_key", "v.rule", "v.column_name")


def _duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    keys = list(KEYS[table])
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(*keys)
    return df.join(dup, keys, "left_semi").select(
        F.lit(table).alias("table_name"),
        row_key(table).alias("row_key"),
        F.lit("primary_key").alias("rule"),
        F.lit("/".join(keys)).alias("column_name"),
    )


def _duplicate_usernames(users: DataFrame) -> DataFrame:
    keyed = users.withColumn("k", folded("username")).filter(F.col("k").isNotNull())
    dup = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("k")
    return keyed.join(dup, "k", "left_semi").select(
        F.lit("users").alias("table_name"),
        F.col("user_id").cast("string").alias("row_key"),
        F.lit("unique").alias("rule"),
        F.lit("username").alias("column_name"),
    )


def constraint_violations(t: Tables, tables: tuple[str, ...] = STATE_TABLES) -> DataFrame:
    """Rows breaking keys, username uniqueness, not-null rules or text length limits."""
    parts: list[DataFrame] = []
    for name in tables:
        df = t[name]
        parts.append(_duplicate_keys(name, df))
        rows = _row_rules(name, df)
        if rows is not None:
            parts.append(rows)
    if "users" in tables:
        parts.append(_duplicate_usernames(t.users))
    return reduce(DataFrame.unionByName, parts)


def _too_long_sql() -> list[str]:
    out = []
    for table in STATE_TABLES:
        key = " || '/' || ".join(f"CAST({c} AS VARCHAR)" for c in KEYS[table])
        for field in SCHEMAS[table].fields:
            limit = length_limit(field.name)
            if isinstance(field.dataType, T.StringType) and limit is not None:
                out.append(
                    f"SELECT '{table}', {key}, 'too_long', '{field.name}' FROM {table} "
                    f"WHERE length({field.name}) > {limit}"
                )
        for c in NOT_NULL.get(table, ()):
            out.append(f"SELECT '{table}', {key}, 'not_null', '{c}' FROM {table} WHERE {c} IS NULL")
        same = " AND ".join(f"y.{c} = x.{c}" for c in KEYS[table])
        xkey = " || '/' || ".join(f"CAST(x.{c} AS VARCHAR)" for c in KEYS[table])
        out.append(
            f"SELECT '{table}', {xkey}, 'primary_key', '{'/'.join(KEYS[table])}' FROM {table} x "
            f"WHERE (SELECT count(*) FROM {table} y WHERE {same}) > 1"
        )
    out.append(
        "SELECT 'users', CAST(user_id AS VARCHAR), 'unique', 'username' FROM users "
        "WHERE lower(rtrim(username)) IN (SELECT lower(rtrim(username)) FROM users "
        "GROUP BY 1 HAVING count(*) > 1)"
    )
    return out


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(_too_long_sql())


def orphan_rows(t: Tables) -> DataFrame:
    """Rows whose non-null foreign key has no parent row: one row per child row and edge."""
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        parents = t[parent].select(F.col(parent_column).alias(column))
        orphans = t[child].filter(F.col(column).isNotNull()).join(parents, column, "left_anti")
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                row_key(child).alias("row_key"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("bigint").alias("missing_value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, "
    + " || '/' || ".join(f"CAST(c.{k} AS VARCHAR)" for k in KEYS[child])
    + f" AS row_key, '{column}' AS column_name, c.{column} AS missing_value "
    f"FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{column})"
    for child, column, parent, pcol in FOREIGN_KEYS
)


def table_profile(t: Tables, tables: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """Per table and declared column: type, row count and null count (one scan per table)."""
    parts = []
    for name in tables:
        schema = SCHEMAS[name]
        counts = t[name].agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(schema.fields)],
        )
        stacked = counts.select(
            "row_count",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.col(f"n{i}").alias("null_count"),
                        )
                        for i, f in enumerate(schema.fields)
                    ]
                )
            ).alias("c"),
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"), "c.column_name", "c.data_type", "row_count", "c.null_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)
