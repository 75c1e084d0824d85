"""Bring tables stored in an older, narrower layout up to the current schema.

Missing columns become typed nulls, present ones are cast to the declared
type, and the column order follows the current schema, so older files can be
unioned with or replace current ones without any change downstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.sources.tables import SCHEMAS


def missing_columns(df: DataFrame, table: str) -> list[str]:
    present = set(df.columns)
    return [f.name for f in SCHEMAS[table].fields if f.name not in present]


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the current columns of ``table``, in order and typed."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[table].fields
        ]
    )


def conform_report(old_tables: dict[str, DataFrame]) -> DataFrame:
    """Conform each old table and list its rows with the number of columns added as null."""
    parts = []
    for table, df in old_tables.items():
        added = len(missing_columns(df, table))
        conformed = conform_schema(df, table)
        key = SCHEMAS[table].fields[0].name
        parts.append(
            conformed.select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("bigint").alias("row_key"),
                F.lit(added).cast("int").alias("missing_columns"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def write_conformed(old_tables: dict[str, DataFrame], folder: str, mode: str = "errorifexists") -> None:
    """Write each conformed table as ``<folder>/<table>.parquet`` with the current schema."""
    for table, df in old_tables.items():
        conform_schema(df, table).write.mode(mode).parquet(f"{folder.rstrip('/')}/{table}.parquet")
