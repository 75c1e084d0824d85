"""Running sums and consecutive numbering that stay distributed under key skew.

A plain ``sum().over(Window.partitionBy(key).orderBy(seq))`` sends every row
of a key to one task; one medicine is on a tenth of all order lines, so that
task would hold a tenth of the data. Here the ordered rows are cut into
chunks of a monotone chunk key (ranges of ``seq``, expiry days...): sums
run inside ``(key, chunk)`` partitions, and a second, tiny window over the
per-chunk totals adds each chunk's offset. Work per task is bounded by the
chunk size, not by the key's share of the data.

The same idea numbers rows consecutively without a global single-partition
``row_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of a chunk of request sequence numbers.
SEQ_CHUNK = 1 << 15


def seq_chunk(seq: str | Column = "seq", width: int = SEQ_CHUNK) -> Column:
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(c / F.lit(width)).cast("bigint")


def running_sum(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column,
    values: dict[str, str | Column],
) -> DataFrame:
    """Add, for each output name, the sum of its value over strictly earlier rows of the group.

    ``chunk`` must never decrease along ``order`` within a group of ``by``;
    rows are ordered by ``order`` inside a chunk and chunks by their key.
    """
    by = list(by)
    staged = df.withColumn("_chunk", chunk)
    for name, v in values.items():
        staged = staged.withColumn(f"_v_{name}", F.coalesce(v if isinstance(v, Column) else F.col(v), F.lit(0)))
    inside = Window.partitionBy(*by, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    for name in values:
        staged = staged.withColumn(f"_in_{name}", F.coalesce(F.sum(f"_v_{name}").over(inside), F.lit(0)))
    # Totals come from the windowed rows, so the input is shuffled once and both
    # branches read the same (reused) exchange; the windowed side is already
    # partitioned by (by, chunk) for the final join with the small offsets.
    totals = staged.groupBy(*by, "_chunk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_chunk", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in values]
    )
    joined = staged.join(offsets, [*by, "_chunk"], "inner")
    for name in values:
        joined = joined.withColumn(name, (F.col(f"_off_{name}") + F.col(f"_in_{name}")).cast("bigint"))
    drop = ["_chunk"] + [f"_{p}_{n}" for n in values for p in ("v", "in", "off")]
    return joined.drop(*drop)


def consecutive_ids(
    df: DataFrame,
    id_col: str,
    order: Sequence[str],
    start: Column | int,
    chunk: Column | None = None,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` (which must be unique).

    Rows are numbered inside chunks of the first order column and shifted by
    the sizes of all earlier chunks, so no single task sees every row and the
    result does not depend on partitioning.
    """
    chunk = seq_chunk(order[0]) if chunk is None else chunk
    one = df.withColumn("_one", F.lit(1))
    numbered = running_sum(one, [], [F.col(c) for c in order], chunk, {"_rank": "_one"})
    base = F.lit(start) if isinstance(start, int) else start
    return numbered.withColumn(id_col, (base + F.col("_rank") + F.lit(1)).cast("bigint")).drop("_one", "_rank")


def next_id_base(table: DataFrame, id_col: str) -> DataFrame:
    """One-row frame with the current largest id (0 for an empty table) as ``_base``."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_base"))


def number_rows(target: DataFrame, rows: DataFrame, id_col: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with fresh consecutive keys above the current maximum of ``target``.

    The maximum is a one-row aggregate attached by a broadcast of that row.
    """
    base = next_id_base(target, id_col)
    return consecutive_ids(rows.crossJoin(F.broadcast(base)), id_col, order, F.col("_base")).drop("_base")


def append_with_ids(
    target: DataFrame,
    rows: DataFrame,
    id_col: str,
    order: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` to ``target`` with fresh consecutive keys above the current maximum.

    Returns ``(new_target, numbered_rows)``; ``numbered_rows`` keeps the
    ordering columns so callers can tie the new keys back to their source.
    """
    numbered = number_rows(target, rows, id_col, order)
    return target.unionByName(numbered.select(*target.columns)), numbered


def running_last(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    chunk: Column,
    values: dict[str, str | Column],
    earlier: bool = False,
) -> DataFrame:
    """Add, for each output name, the last non-null value so far in ``order``.

    This row is included, or with ``earlier`` only those before it. Chunked like ``running_sum``: the last value inside each ``(by, chunk)``
    partition, completed by the last value of the earlier chunks.
    """
    by = list(by)
    staged = df.withColumn("_chunk", chunk)
    for name, v in values.items():
        staged = staged.withColumn(f"_v_{name}", v if isinstance(v, Column) else F.col(v))
    inside = Window.partitionBy(*by, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1 if earlier else 0)
    for name in values:
        staged = staged.withColumn(f"_in_{name}", F.last(f"_v_{name}", ignorenulls=True).over(inside))
    per_chunk = staged.groupBy(*by, "_chunk").agg(
        *[
            F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col(order))).alias(f"_t_{n}")
            for n in values
        ]
    )
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        *by, "_chunk", *[F.last(f"_t_{n}", ignorenulls=True).over(before).alias(f"_c_{n}") for n in values]
    )
    joined = staged.join(carry, [*by, "_chunk"], "inner")
    for name in values:
        joined = joined.withColumn(name, F.coalesce(F.col(f"_in_{name}"), F.col(f"_c_{name}")))
    drop = ["_chunk"] + [f"_{p}_{n}" for n in values for p in ("v", "in", "c")]
    return joined.drop(*drop)


def running_min(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], chunk: Column, name: str, value: Column) -> DataFrame:
    """Add ``name``, the least ``value`` over strictly earlier rows of the group; null where there are none.

    Chunked like ``running_sum``: the minimum inside each ``(by, chunk)`` partition and that of all earlier chunks.
    """
    by = list(by)
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    staged = df.withColumn("_chunk", chunk).withColumn("_v", value)
    staged = staged.withColumn("_in", F.min("_v").over(earlier(*by, "_chunk").orderBy(*order)))
    per_chunk = staged.groupBy(*by, "_chunk").agg(F.min("_v").alias("_t"))
    carry = per_chunk.select(*by, "_chunk", F.min("_t").over(earlier(*by).orderBy("_chunk")).alias("_c"))
    return staged.join(carry, [*by, "_chunk"]).withColumn(name, F.least("_in", "_c")).drop("_chunk", "_v", "_in", "_c")
