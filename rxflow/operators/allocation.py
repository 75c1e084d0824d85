"""Stock checks and first-expiry-first-out (FEFO) lot allocation without row loops.

The application walks lots one at a time per order line. Here both sides
become intervals on a per-medicine unit axis: lots, in FEFO order, cover
``[s_lo, s_hi)`` and demand lines, in request order, cover ``[d_lo, d_hi)``.
A line draws from a lot exactly the overlap of the two intervals, which is
the unit-by-unit FEFO result.

The overlap join is bucketed: each interval is copied to the fixed-width
buckets of the unit axis it touches and the join key is
``(medicine_id, bucket)``. Bucket width per medicine is its supply
divided by its interval count, so the copies stay proportional to the number
of intervals and no medicine ever pairs all its lines with all its lots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.operators.feeds import explode_lines, order_requests
from rxflow.operators.prefix import running_sum, seq_chunk
from rxflow.plans.checkpoints import cut_lineage

# Running sums over lots are cut by expiry day and, within a day, by ranges of this many lot ids.
LOT_RANGE = 1 << 22
_EPOCH = "1970-01-01"
_NULLS_FIRST = -(1 << 40)

# Most buckets that one array holds while an interval is spread over them.
_BUCKETS_AT_ONCE = 10_000


def order_lines(api_requests: DataFrame) -> DataFrame:
    """Readable order requests as lines: request_id, seq, user_id, line_no, medicine_id, quantity, unit_price."""
    orders = order_requests(api_requests).filter(F.size("items") > 0)
    return explode_lines(orders)


def lot_chunk(lot_range: int = LOT_RANGE) -> Column:
    """Expiry day and range of lot ids: rises in FEFO order, and splits a medicine whose lots have no expiry date."""
    day = F.coalesce(F.datediff("expiry_date", F.lit(_EPOCH).cast("date")), F.lit(_NULLS_FIRST))
    ids = F.coalesce(F.floor(F.col("batch_id") / lot_range), F.lit(_NULLS_FIRST))
    return F.struct(day.alias("day"), ids.alias("ids"))


def fefo_lots(medicine_batches: DataFrame, lot_range: int = LOT_RANGE) -> DataFrame:
    """Non-empty lots with their FEFO interval ``[s_lo, s_hi)`` per medicine."""
    lots = medicine_batches.filter((F.col("quantity") > 0) & F.col("medicine_id").isNotNull()).select(
        "medicine_id", "batch_id", "expiry_date", F.col("quantity").cast("bigint").alias("quantity")
    )
    order = [F.col("expiry_date").asc_nulls_first(), F.col("batch_id")]
    with_lo = running_sum(lots, ["medicine_id"], order, lot_chunk(lot_range), {"s_lo": "quantity"})
    return with_lo.withColumn("s_hi", F.col("s_lo") + F.col("quantity"))


def demand_intervals(lines: DataFrame) -> DataFrame:
    """Demand lines with their interval ``[d_lo, d_hi)`` per medicine, in seq then line order."""
    d = lines.withColumn("qty", F.col("quantity").cast("bigint"))
    with_lo = running_sum(d, ["medicine_id"], [F.col("seq"), F.col("line_no")], seq_chunk("seq"), {"d_lo": "qty"})
    return with_lo.withColumn("d_hi", F.col("d_lo") + F.col("qty"))


def _bucket_width(lots: DataFrame, demand: DataFrame) -> DataFrame:
    """Per medicine with lots: its ``supply`` and the ``width`` of its buckets."""
    supply = lots.groupBy("medicine_id").agg(F.max("s_hi").alias("supply"), F.count(F.lit(1)).alias("n_lots"))
    need = demand.groupBy("medicine_id").agg(F.count(F.lit(1)).alias("n_lines"))
    count = F.col("n_lots") + F.coalesce(F.col("n_lines"), F.lit(0))
    return supply.join(need, "medicine_id", "left").select(
        "medicine_id", F.ceil(F.col("supply") / count).cast("bigint").alias("width"), "supply"
    )


def _in_buckets(rows: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """A copy of each row for every ``bucket`` that ``[lo, hi)`` touches, spread in two steps of short arrays."""
    last = F.floor((hi - 1) / F.col("width"))
    steps = F.sequence(F.floor(lo / F.col("width")), last, F.lit(_BUCKETS_AT_ONCE).cast("bigint"))
    stop = F.least(last, F.col("_step") + (_BUCKETS_AT_ONCE - 1))
    return rows.withColumn("_step", F.explode(steps)).withColumn("bucket", F.explode(F.sequence("_step", stop))).drop("_step")


def allocate(lots: DataFrame, demand: DataFrame) -> DataFrame:
    """FEFO allocation of demand intervals to lot intervals.

    ``lots`` come from ``fefo_lots`` and ``demand`` from ``demand_intervals``
    (extra demand columns are carried through). One row per line and lot it
    draws from (``units > 0``), plus one row with a null ``batch_id`` for the
    unmet part of a line.
    """
    # Both sides are read several times below.
    lots, demand = cut_lineage(lots.sparkSession, lots), cut_lineage(demand.sparkSession, demand)
    widths = _bucket_width(lots, demand)
    lot_w = lots.join(widths, "medicine_id").select("medicine_id", "batch_id", "s_lo", "s_hi", "width")
    lot_b = _in_buckets(lot_w, F.col("s_lo"), F.col("s_hi"))
    dem_w = demand.join(widths, "medicine_id", "left")
    # Demand beyond the supply draws from no lot, so it is cut off before it is spread.
    met = F.least(F.col("d_hi"), F.col("supply"))
    dem_b = _in_buckets(dem_w.filter((F.col("d_lo") < F.col("supply")) & (F.col("d_lo") < F.col("d_hi"))), F.col("d_lo"), met)
    lo = F.greatest(F.col("s_lo"), F.col("d_lo"))
    hi = F.least(F.col("s_hi"), F.col("d_hi"))
    pairs = (
        dem_b.join(lot_b.drop("width"), ["medicine_id", "bucket"], "inner")
        .filter((lo < hi) & (F.col("bucket") == F.floor(lo / F.col("width"))))
        .withColumn("units", (hi - lo).cast("int"))
    )
    extra = [c for c in demand.columns if c not in ("d_lo", "d_hi", "qty")]
    drawn = pairs.select(*extra, "batch_id", "units")
    short_units = F.col("d_hi") - F.greatest(F.col("d_lo"), F.least(F.col("d_hi"), F.coalesce(F.col("supply"), F.lit(0))))
    short = dem_w.filter(short_units > 0).select(
        *extra, F.lit(None).cast("bigint").alias("batch_id"), short_units.cast("int").alias("units")
    )
    return drawn.unionByName(short)


def allocate_batches(api_requests: DataFrame, medicine_batches: DataFrame) -> DataFrame:
    """FEFO allocation of every usable order line in the log, ignoring admission."""
    lines = order_lines(api_requests).filter(
        (F.col("quantity") >= 0) & F.col("medicine_id").isNotNull()
    ).select("request_id", "seq", "line_no", "medicine_id", "quantity")
    # The running sums read the lines twice, but their request bodies are parsed once.
    lines = cut_lineage(api_requests.sparkSession, lines)
    out = allocate(fefo_lots(medicine_batches), demand_intervals(lines))
    return out.select("request_id", "line_no", "medicine_id", "batch_id", "units")


def check_stock(api_requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Dry-run stock check of each order request against the given inventory.

    Per medicine the order's summed quantity must not exceed current stock
    (null as 0); the first failing line names the status.
    """
    lines = order_lines(api_requests).select("request_id", "line_no", "medicine_id", "quantity")
    per_med = lines.groupBy("request_id", "medicine_id").agg(
        F.min("line_no").alias("first_line"), F.sum("quantity").cast("bigint").alias("requested")
    )
    stock = inventory.select("medicine_id", "current_stock", F.lit(True).alias("stocked"))
    checked = per_med.join(stock, "medicine_id", "left").withColumn(
        "status",
        F.when(F.col("stocked").isNull(), "not_in_inventory").when(
            F.col("requested") > F.coalesce(F.col("current_stock"), F.lit(0)), "insufficient_stock"
        ),
    )
    lines_of = lines.groupBy("request_id").agg(F.min("line_no").alias("_any"))
    failing = checked.filter(F.col("status").isNotNull()).withColumn(
        "available", F.coalesce(F.col("current_stock"), F.lit(0))
    )
    first = failing.groupBy("request_id").agg(
        F.min_by(F.struct("status", "medicine_id", "requested", "available"), F.col("first_line")).alias("f")
    )
    return lines_of.join(first, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("f.status"), F.lit("ok")).alias("status"),
        F.col("f.medicine_id").alias("medicine_id"),
        F.col("f.requested").alias("requested"),
        F.col("f.available").cast("int").alias("available"),
    )
