"""JSON export of flat or nested results for downstream consumers.

Null fields are written as JSON ``null`` rather than dropped, so every
document carries every key, and nested arrays and structs are written as
JSON arrays and objects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON lines files under ``path``, keeping null fields.

    An existing ``path`` is an error unless the caller chooses another ``mode``.
    """
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def as_json(*columns: str | Column) -> Column:
    """The given columns as one JSON object string per row, keeping null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
