"""Stock health: bands, stale statuses, low-lot alerts, dashboard counters and top alerts.

Stored statuses are reported as stored and never re-derived on read, so a
stale status shows up in the counters exactly as the dashboard would show it.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.functions.columns import folded, stock_band
from rxflow.sources.tables import Tables

LOW_BATCH_MESSAGE = "Low stock alert: Quantity below 40% of capacity"


def timestamp_literal(as_of: str | datetime) -> Column:
    """A timestamp constant read in the session time zone."""
    text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(as_of, datetime) else str(as_of)
    return F.lit(text).cast("timestamp")


def classify_stock(t: Tables) -> DataFrame:
    """Band every inventory row by stock and flag stored statuses that disagree."""
    inv = t.inventory
    band = stock_band("current_stock")
    return inv.select(
        "medicine_id",
        "current_stock",
        band.alias("band"),
        F.col("status").alias("stored_status"),
        (F.col("status").isNull() | (F.lower(F.trim(F.col("status"))) != band)).alias("stale"),
    )


CLASSIFY_STOCK_SQL = """
WITH b AS (
  SELECT medicine_id, current_stock, status,
         CASE WHEN current_stock IS NULL OR current_stock <= 0 THEN 'out-of-stock'
              WHEN current_stock <= 20 THEN 'critical'
              WHEN current_stock <= 40 THEN 'low' ELSE 'normal' END AS band
  FROM inventory)
SELECT medicine_id, current_stock, band, status AS stored_status,
       (status IS NULL OR lower(trim(status)) <> band) AS stale
FROM b
"""


def reband_inventory(inventory: DataFrame) -> DataFrame:
    """Inventory with every status replaced by the band of its current stock."""
    return inventory.withColumn("status", stock_band("current_stock"))


def low_batch_alerts(t: Tables, as_of: str | datetime, threshold: float = 0.4) -> DataFrame:
    """One alert per lot filled below ``threshold`` of its capacity (compared exactly).

    A null quantity or capacity never alerts; empty lots do.
    """
    limit = F.col("max_capacity").cast("decimal(20,0)") * F.lit(Decimal(str(threshold)))
    return t.medicine_batches.filter(F.col("quantity") < limit).select(
        "batch_id",
        "medicine_id",
        "quantity",
        timestamp_literal(as_of).alias("alert_date"),
        F.lit(LOW_BATCH_MESSAGE).alias("alert_message"),
    )


def number_alerts(medicine_alerts: DataFrame, alerts: DataFrame) -> DataFrame:
    """``alerts`` as rows of the alert table, under fresh consecutive alert ids by lot id."""
    from rxflow.operators.prefix import consecutive_ids, next_id_base, seq_chunk

    rows = alerts.crossJoin(F.broadcast(next_id_base(medicine_alerts, "alert_id")))
    numbered = consecutive_ids(rows, "alert_id", ["batch_id"], F.col("_base"), seq_chunk("batch_id"))
    return numbered.select(*medicine_alerts.columns)


def append_low_batch_alerts(medicine_alerts: DataFrame, alerts: DataFrame) -> DataFrame:
    """The alert table with ``alerts`` appended.

    Earlier alerts are kept; nothing is de-duplicated, as the stock alert procedure does.
    """
    return medicine_alerts.unionByName(number_alerts(medicine_alerts, alerts))


LOW_BATCH_ALERTS_SQL = """
SELECT batch_id, medicine_id, quantity, TIMESTAMP '2026-07-01 00:00:00' AS alert_date,
       'Low stock alert: Quantity below 40% of capacity' AS alert_message
FROM medicine_batches
WHERE quantity < max_capacity * 0.4
"""


def stock_kpis(t: Tables) -> DataFrame:
    """Critical, low and in-stock counters over all inventory rows, in one pass."""
    status = folded("status")
    stock = F.col("current_stock")
    return t.inventory.agg(
        F.count_if((status == "critical") | stock.between(1, 20)).alias("critical_alerts"),
        F.count_if((status == "low") | stock.between(21, 40)).alias("low_stock"),
        F.count_if((stock > 0) | (F.col("total_quantity") > 0)).alias("total_meds"),
    )


STOCK_KPIS_SQL = """
SELECT count(*) FILTER (WHERE lower(rtrim(status)) = 'critical' OR current_stock BETWEEN 1 AND 20) AS critical_alerts,
       count(*) FILTER (WHERE lower(rtrim(status)) = 'low' OR current_stock BETWEEN 21 AND 40) AS low_stock,
       count(*) FILTER (WHERE current_stock > 0 OR total_quantity > 0) AS total_meds
FROM inventory
"""


def top_stock_alerts(t: Tables, as_of: str | datetime, k: int = 5) -> DataFrame:
    """The ``k`` most urgent stock alerts: critical before low, least stock first.

    ``orderBy().limit()`` plans as a top-k per partition and a final merge of
    at most ``k`` rows per partition; ranks are numbered on those ``k`` rows.
    """
    status = folded("status")
    candidates = t.inventory.filter(status.isin("critical", "low")).select(
        "medicine_id",
        "medicine_name",
        "current_stock",
        F.when(status == "critical", 0).otherwise(1).alias("tier"),
    )
    top = candidates.orderBy(
        "tier", F.col("current_stock").asc_nulls_first(), "medicine_id"
    ).limit(k)
    stock_text = F.col("current_stock").cast("string")
    message = F.when(
        F.col("tier") == 0, F.concat(F.lit("Critical stock level: "), stock_text, F.lit(" units remaining"))
    ).otherwise(F.concat(F.lit("Low stock level: "), stock_text, F.lit(" units remaining")))
    ranked = top.withColumn(
        "rank",
        F.row_number().over(
            _single_window().orderBy("tier", F.col("current_stock").asc_nulls_first(), "medicine_id")
        ).cast("int"),
    )
    return ranked.select(
        "rank",
        F.col("medicine_id").alias("alert_id"),
        "medicine_name",
        F.col("current_stock").alias("quantity"),
        message.alias("alert_message"),
        F.when(F.col("current_stock").isNull() | (F.col("current_stock") < 20), "critical")
        .otherwise("warning")
        .alias("severity"),
        timestamp_literal(as_of).alias("alert_date"),
    )


def _single_window():
    from pyspark.sql import Window

    # Applied only to the k rows left after the limit.
    return Window.partitionBy(F.lit(0))


TOP_STOCK_ALERTS_SQL = """
WITH c AS (
  SELECT medicine_id, medicine_name, current_stock,
         CASE WHEN lower(rtrim(status)) = 'critical' THEN 0 ELSE 1 END AS tier
  FROM inventory WHERE lower(rtrim(status)) IN ('critical', 'low')),
r AS (
  SELECT *, row_number() OVER (ORDER BY tier, current_stock NULLS FIRST, medicine_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, medicine_id AS alert_id, medicine_name, current_stock AS quantity,
       CASE WHEN tier = 0 THEN 'Critical stock level: ' || CAST(current_stock AS VARCHAR) || ' units remaining'
            ELSE 'Low stock level: ' || CAST(current_stock AS VARCHAR) || ' units remaining' END AS alert_message,
       CASE WHEN current_stock IS NULL OR current_stock < 20 THEN 'critical' ELSE 'warning' END AS severity,
       TIMESTAMP '2026-07-01 00:00:00' AS alert_date
FROM r WHERE rank <= 5
"""


def next_expiring_batch(t: Tables) -> DataFrame:
    """Per medicine, the non-empty lot that first-expiry-first-out picking draws next.

    Null expiry comes first, then the earliest date, then the lowest lot id.
    Written as a grouped ``min`` over an ordering struct, so the hash aggregate
    combines map-side and a medicine with very many lots never lands whole in
    one task.
    """
    lots = t.medicine_batches.filter((F.col("quantity") > 0) & F.col("medicine_id").isNotNull())
    pick = F.min(
        F.struct(
            F.col("expiry_date").isNotNull().alias("dated"),
            F.coalesce(F.col("expiry_date"), F.lit("0001-01-01").cast("date")).alias("expiry_key"),
            F.col("batch_id"),
            F.col("expiry_date"),
            F.col("quantity"),
        )
    ).alias("pick")
    return lots.groupBy("medicine_id").agg(pick).select(
        "medicine_id", "pick.batch_id", "pick.expiry_date", "pick.quantity"
    )


NEXT_EXPIRING_BATCH_SQL = """
SELECT medicine_id, batch_id, expiry_date, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY medicine_id ORDER BY expiry_date NULLS FIRST, batch_id) AS rn
  FROM medicine_batches WHERE quantity > 0 AND medicine_id IS NOT NULL) WHERE rn = 1
"""


LOW_BATCH_ALERT_LOG_SQL = """
SELECT alert_id, medicine_id, alert_date, quantity, alert_message FROM medicine_alerts
UNION ALL
SELECT (SELECT COALESCE(max(alert_id), 0) FROM medicine_alerts)
       + CAST(row_number() OVER (ORDER BY batch_id) AS BIGINT) AS alert_id, medicine_id,
       TIMESTAMP '2026-07-01 00:00:00' AS alert_date, quantity,
       'Low stock alert: Quantity below 40% of capacity' AS alert_message
FROM medicine_batches
WHERE quantity < max_capacity * 0.4
"""
