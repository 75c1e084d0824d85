"""Catalog reports: medicines with maker and stock, supplier lists, lookups, directories.

Every join here is an equi-join on a table key, so Spark picks broadcast or
sort-merge by measured size (``spark.sql.autoBroadcastJoinThreshold``) and
adaptive execution re-plans at run time; nothing is broadcast by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.functions.columns import folded
from rxflow.sources import requests as rq
from rxflow.sources.tables import Tables

CATALOG_COLUMNS = (
    "id", "name", "description", "company_id", "company_name",
    "production_date", "expiry_date", "price", "total_quantity",
)


def medicine_catalog(t: Tables, ordered: bool = True) -> DataFrame:
    """Every catalog medicine with its maker's name and stocked total quantity (0 if none)."""
    companies = t.companies.select("company_id", F.col("name").alias("company_name"))
    stock = t.inventory.select(
        F.col("medicine_id").alias("id"), F.col("total_quantity").alias("stocked")
    )
    out = (
        t.medicines.join(companies, "company_id", "left")
        .join(stock, "id", "left")
        .withColumn("total_quantity", F.coalesce(F.col("stocked"), F.lit(0)))
        .select(*CATALOG_COLUMNS)
    )
    if ordered:
        out = out.orderBy(F.col("name").asc_nulls_first(), F.col("id"))
    return out


MEDICINE_CATALOG_SQL = """
SELECT m.id, m.name, m.description, m.company_id, c.name AS company_name,
       m.production_date, m.expiry_date, m.price,
       COALESCE(i.total_quantity, 0) AS total_quantity
FROM medicines m
LEFT JOIN companies c ON c.company_id = m.company_id
LEFT JOIN inventory i ON i.medicine_id = m.id
"""


def medicines_by_supplier(t: Tables, supplier_id: int | None = None) -> DataFrame:
    """Medicines each supplier is linked to through supplier price links.

    Links to medicines missing from the catalog are dropped; inventory's own
    supplier plays no part. ``supplier_id`` narrows the list to one supplier.
    """
    links = t.medicine_suppliers.select(F.col("medicine_id").alias("id"), "supplier_id")
    if supplier_id is not None:
        links = links.filter(F.col("supplier_id") == supplier_id)
    links = links.dropDuplicates(["id", "supplier_id"])
    catalog = medicine_catalog(t, ordered=False).select(
        "id", "name", "company_name", "price", "total_quantity"
    )
    return links.join(catalog, "id", "inner").select(
        "supplier_id", "id", "name", "company_name", "price", "total_quantity"
    )


MEDICINES_BY_SUPPLIER_SQL = """
SELECT DISTINCT ms.supplier_id, m.id, m.name, c.name AS company_name, m.price,
       COALESCE(i.total_quantity, 0) AS total_quantity
FROM medicine_suppliers ms
JOIN medicines m ON m.id = ms.medicine_id
LEFT JOIN companies c ON c.company_id = m.company_id
LEFT JOIN inventory i ON i.medicine_id = m.id
"""


def medicine_details(t: Tables, lookups: DataFrame | None = None) -> DataFrame:
    """Answer medicine lookups with the catalog entry, or ``found = false``.

    ``lookups`` has ``request_id`` and ``medicine_id``; by default every
    ``GET /api/medicines/{id}`` request in the log.
    """
    if lookups is None:
        lookups = rq.of_kinds(t.api_requests, "medicine_lookup").select(
            "request_id", rq.route_target_id().alias("medicine_id")
        )
    catalog = medicine_catalog(t, ordered=False).select(
        F.col("id").alias("medicine_id"), "name", "company_name", "price", "total_quantity"
    ).withColumn("found", F.lit(True))
    return lookups.join(catalog, "medicine_id", "left").select(
        "request_id",
        "medicine_id",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "name",
        "company_name",
        "price",
        "total_quantity",
    )


MEDICINE_DETAILS_SQL = """
WITH lookups AS (
  SELECT DISTINCT request_id,
         CAST(regexp_extract(path, '^/api/medicines/([0-9]+)$', 1) AS BIGINT) AS medicine_id
  FROM api_requests
  WHERE method = 'GET' AND regexp_matches(path, '^/api/medicines/[0-9]+$')
)
SELECT l.request_id, l.medicine_id, m.id IS NOT NULL AS found, m.name, c.name AS company_name,
       m.price, CASE WHEN m.id IS NOT NULL THEN COALESCE(i.total_quantity, 0) END AS total_quantity
FROM lookups l
LEFT JOIN medicines m ON m.id = l.medicine_id
LEFT JOIN companies c ON c.company_id = m.company_id
LEFT JOIN inventory i ON i.medicine_id = m.id
"""


def inventory_report(t: Tables, ordered: bool = True) -> DataFrame:
    """Inventory rows in stock or carrying a status, with supplier name and catalog price."""
    suppliers = t.suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    prices = t.medicines.select(F.col("id").alias("medicine_id"), "price")
    out = (
        t.inventory.filter((F.col("current_stock") > 0) | F.col("status").isNotNull())
        .join(suppliers, "supplier_id", "left")
        .join(prices, "medicine_id", "left")
        .select(
            "medicine_id", "medicine_name", "category", "current_stock", "expiry_date",
            "status", "total_quantity", "supplier_id", "supplier_name", "price",
        )
    )
    if ordered:
        out = out.orderBy(F.col("medicine_name").asc_nulls_first(), "medicine_id")
    return out


INVENTORY_REPORT_SQL = """
SELECT i.medicine_id, i.medicine_name, i.category, i.current_stock, i.expiry_date, i.status,
       i.total_quantity, i.supplier_id, s.name AS supplier_name, m.price
FROM inventory i
LEFT JOIN suppliers s ON s.supplier_id = i.supplier_id
LEFT JOIN medicines m ON m.id = i.medicine_id
WHERE i.current_stock > 0 OR i.status IS NOT NULL
"""


def directory(t: Tables, kinds: tuple[str, ...] = ("company", "supplier", "pharmacy")) -> DataFrame:
    """Manufacturers, suppliers and pharmacies, each sorted by name ignoring case and trailing spaces."""
    parts = {
        "company": t.companies.select(F.col("company_id").alias("id"), "name", "email", "address", "phone"),
        "supplier": t.suppliers.select(F.col("supplier_id").alias("id"), "name", "email", "address", "phone"),
        "pharmacy": t.pharmacies.select("id", "name", "email", "address", "phone"),
    }
    frames = [parts[k].select(F.lit(k).alias("kind"), "*") for k in kinds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("kind", folded("name").asc_nulls_first(), "id")


DIRECTORY_SQL = """
SELECT 'company' AS kind, company_id AS id, name, email, address, phone FROM companies
UNION ALL
SELECT 'supplier', supplier_id, name, email, address, phone FROM suppliers
UNION ALL
SELECT 'pharmacy', id, name, email, address, phone FROM pharmacies
"""
