"""Stock-driven special offers: the scarcer an item, the larger its discount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.functions.columns import js_trim
from rxflow.sources.tables import Tables

DEFAULT_DESCRIPTION = "Special offer on this medicine"
DEFAULT_COMPANY = "Unknown Company"
DEFAULT_NAME = "Unknown Medicine"


def discount_percent(stock) -> "F.Column":
    """30% when out at exactly 0, 25% below 20 (negatives too), 20% below 50, 15% below 100, else 10%."""
    return (
        F.when(stock == 0, 30)
        .when(stock < 20, 25)
        .when(stock < 50, 20)
        .when(stock < 100, 15)
        .otherwise(10)
    )


def special_offers(t: Tables, ordered: bool = True) -> DataFrame:
    """One offer per stocked catalog medicine, with an exact (unrounded) discounted price."""
    inv = t.inventory.select(
        F.col("medicine_id").alias("id"), "medicine_name", "current_stock", "total_quantity"
    )
    meds = t.medicines.select("id", F.col("name").alias("catalog_name"), "description", "company_id", "price")
    companies = t.companies.select("company_id", F.col("name").alias("maker"))
    stock = F.coalesce(F.col("current_stock"), F.col("total_quantity"), F.lit(0))
    base = (
        inv.join(meds, "id", "inner")
        .join(companies, "company_id", "left")
        .withColumn("stock", stock)
        .withColumn("discount_percent", discount_percent(F.col("stock")))
        .withColumn("price", F.coalesce(F.col("price"), F.lit(0).cast("decimal(10,2)")))
    )
    out = base.select(
        "id",
        F.coalesce(F.col("medicine_name"), F.col("catalog_name")).alias("name"),
        F.coalesce(F.col("description"), F.lit(DEFAULT_DESCRIPTION)).alias("description"),
        "price",
        F.coalesce(F.col("maker"), F.lit(DEFAULT_COMPANY)).alias("company_name"),
        "stock",
        F.col("discount_percent").cast("int").alias("discount_percent"),
        (F.col("price") * (F.lit(100) - F.col("discount_percent")) / F.lit(100))
        .cast("decimal(14,4)")
        .alias("discounted_price"),
    )
    if ordered:
        out = out.orderBy(F.col("discount_percent").desc(), "name", "id")
    return out


SPECIAL_OFFERS_SQL = """
WITH b AS (
  SELECT i.medicine_id AS id, COALESCE(i.medicine_name, m.name) AS name,
         COALESCE(m.description, 'Special offer on this medicine') AS description,
         COALESCE(m.price, 0) AS price, COALESCE(c.name, 'Unknown Company') AS company_name,
         COALESCE(i.current_stock, i.total_quantity, 0) AS stock
  FROM inventory i JOIN medicines m ON m.id = i.medicine_id
  LEFT JOIN companies c ON c.company_id = m.company_id),
d AS (
  SELECT *, CASE WHEN stock = 0 THEN 30 WHEN stock < 20 THEN 25 WHEN stock < 50 THEN 20
                 WHEN stock < 100 THEN 15 ELSE 10 END AS discount_percent FROM b)
SELECT id, name, description, CAST(price AS DECIMAL(10,2)) AS price, company_name, stock,
       CAST(discount_percent AS INTEGER) AS discount_percent,
       CAST(price * (100 - discount_percent) / 100 AS DECIMAL(14,4)) AS discounted_price
FROM d
"""


def special_offer_terms(offers: DataFrame) -> DataFrame:
    """Offer cards: savings, minimum order quantity and a best-value flag, money in cents."""
    name = F.col("name")
    return offers.select(
        "id",
        F.when(name.isNull() | (js_trim(name) == ""), F.lit(DEFAULT_NAME)).otherwise(name).alias("name"),
        "stock",
        "discount_percent",
        F.round(F.col("discounted_price"), 2).cast("decimal(12,2)").alias("discounted_price"),
        F.round(F.col("price") - F.col("discounted_price"), 2).cast("decimal(12,2)").alias("savings"),
        F.when(F.col("stock") < 50, 50).when(F.col("stock") < 100, 100).otherwise(150).alias("min_order"),
        (F.col("discount_percent") >= 30).alias("best_value"),
    )


SPECIAL_OFFER_TERMS_SQL = """
WITH b AS (
  SELECT i.medicine_id AS id, COALESCE(i.medicine_name, m.name) AS name,
         COALESCE(m.price, 0) AS price, COALESCE(i.current_stock, i.total_quantity, 0) AS stock
  FROM inventory i JOIN medicines m ON m.id = i.medicine_id),
d AS (
  SELECT *, CASE WHEN stock = 0 THEN 30 WHEN stock < 20 THEN 25 WHEN stock < 50 THEN 20
                 WHEN stock < 100 THEN 15 ELSE 10 END AS discount_percent FROM b),
p AS (SELECT *, CAST(price * (100 - discount_percent) / 100 AS DECIMAL(14,4)) AS dp FROM d)
SELECT id,
       CASE WHEN name IS NULL OR regexp_replace(name, '^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$', '', 'g') = ''
            THEN 'Unknown Medicine' ELSE name END AS name,
       stock, CAST(discount_percent AS INTEGER) AS discount_percent,
       CAST(round(dp, 2) AS DECIMAL(12,2)) AS discounted_price,
       CAST(round(price - dp, 2) AS DECIMAL(12,2)) AS savings,
       CASE WHEN stock < 50 THEN 50 WHEN stock < 100 THEN 100 ELSE 150 END AS min_order,
       discount_percent >= 30 AS best_value
FROM p
"""
