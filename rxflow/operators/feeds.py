"""Typed feeds from request bodies: order lines, stock submissions and profile edits.

The application reads request bodies leniently (``parseInt``-style numbers,
falsy defaults, two spellings of the same field). These operators apply the
same reading as column expressions over the whole log and mark rows that
cannot be used with a reason instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.functions.columns import (
    blank_to_null,
    iso_date,
    is_blank,
    js_trim,
    leading_decimal,
    leading_int,
    numeric_text,
    truthy_number,
)
from rxflow.sources import requests as rq

ITEMS_TYPE = "array<map<string,string>>"


def order_requests(api_requests: DataFrame) -> DataFrame:
    """Order requests, one per request id, with header fields and parsed items.

    ``items`` is null when the body is unreadable or has no list of objects.
    """
    parsed = rq.parse(rq.of_kinds(api_requests, "order"))
    items = F.from_json(rq.field("items"), ITEMS_TYPE)
    return parsed.select(
        "request_id",
        "seq",
        "ts",
        "user_id",
        F.col("fields").isNotNull().alias("readable"),
        numeric_text(rq.field("PharmacyID"), "bigint").alias("pharmacy_id"),
        numeric_text(rq.field("SupplierID"), "bigint").alias("supplier_id"),
        numeric_text(rq.field("TotalAmount"), "decimal(10,2)").alias("total_amount"),
        numeric_text(rq.field("redeemedPoints"), "bigint").alias("redeemed_points"),
        items.alias("items"),
    )


def _item(name: str):
    return F.try_element_at(F.col("item"), F.lit(name))


def _units(name: str):
    """A quantity of at least one unit either way, however large; null for missing and 0."""
    units = numeric_text(_item(name), "decimal(38,6)")
    return F.when(F.abs(units) >= 1, units)


def _price(name: str):
    """A price as sent, however large; null for missing and 0."""
    price = numeric_text(_item(name), "decimal(38,2)")
    return F.when(price != 0, price)


def explode_lines(orders: DataFrame) -> DataFrame:
    """One row per order line with the application's alias and default rules.

    medicine: MedicineID, else id (0 or missing falls through); quantity:
    Quantity, else quantity, else 1; unit price: UnitPrice, else unitPrice,
    else 0. A quantity or price too large for its column is null. Orders without lines give no rows here.
    """
    lines = orders.select("*", F.posexplode("items").alias("pos", "item"))
    return lines.select(
        *[c for c in orders.columns if c != "items"],
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.coalesce(truthy_number(_item("MedicineID")), truthy_number(_item("id"))).alias("medicine_id"),
        F.coalesce(_units("Quantity"), _units("quantity"), F.lit(1)).try_cast("int").alias("quantity"),
        F.coalesce(_price("UnitPrice"), _price("unitPrice"), F.lit(0)).try_cast("decimal(10,2)").alias("unit_price"),
    )


def normalize_order_lines(api_requests: DataFrame) -> DataFrame:
    """Order requests flattened to typed lines; bad lines and empty orders are flagged."""
    orders = order_requests(api_requests)
    lines = explode_lines(orders.filter(F.size("items") > 0)).select(
        "request_id",
        "seq",
        "line_no",
        "medicine_id",
        "quantity",
        "unit_price",
        F.when(F.col("quantity").isNull() | (F.col("quantity") < 0), "invalid_quantity")
        .when(F.col("medicine_id").isNull(), "missing_medicine")
        .when(F.col("unit_price").isNull(), "invalid_price")
        .alias("reject_reason"),
    )
    empty = orders.filter(F.col("items").isNull() | (F.size("items") == 0)).select(
        "request_id",
        "seq",
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("bigint").alias("medicine_id"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("decimal(10,2)").alias("unit_price"),
        F.lit("empty_order").alias("reject_reason"),
    )
    return lines.unionByName(empty)


def clean_inventory_feed(api_requests: DataFrame) -> DataFrame:
    """Inventory upserts and edits as typed stock rows, read as leniently as the application does.

    Stock is the leading integer of CurrentStock (blank is 0, no leading digits
    rejects the row); price is the leading number of Price (blank or
    unreadable is 0); ExpiryDate must be a valid YYYY-MM-DD date.
    """
    parsed = rq.parse(rq.of_kinds(api_requests, "inventory_upsert", "inventory_update"))
    upsert = F.col("kind") == "inventory_upsert"
    stock_text = rq.field("CurrentStock")
    stock = leading_int(stock_text)
    supplier = rq.field("SupplierID")
    category = rq.field("Category")
    name = rq.field("MedicineName")
    out = parsed.select(
        "request_id",
        "seq",
        "ts",
        "user_id",
        F.when(upsert, "upsert").otherwise("update").alias("mode"),
        F.when(upsert, truthy_number(rq.field("MedicineID"))).otherwise(F.col("target_id")).alias(
            "medicine_id"
        ),
        name.alias("medicine_name"),
        F.when(upsert & is_blank(category), F.lit("General"))
        .otherwise(blank_to_null(category))
        .alias("category"),
        F.when(is_blank(stock_text), F.lit(0)).otherwise(stock).alias("current_stock"),
        F.coalesce(leading_decimal(rq.field("Price")), F.lit(0).cast("decimal(10,2)")).alias("price"),
        iso_date(rq.field("ExpiryDate")).alias("expiry_date"),
        F.when(is_blank(supplier), F.lit(None).cast("bigint"))
        .otherwise(numeric_text(supplier, "bigint"))
        .alias("supplier_id"),
        F.when(F.col("fields").isNull(), "malformed_body")
        .when(upsert & is_blank(name), "missing_name")
        .when(~is_blank(stock_text) & stock.isNull(), "bad_stock")
        .alias("reject_reason"),
    )
    return out


CLEAN_INVENTORY_COLUMNS = (
    "request_id", "mode", "medicine_id", "medicine_name", "category", "current_stock", "price",
    "expiry_date", "supplier_id", "reject_reason",
)

PROFILE_FIELDS = {
    "address": "address",
    "phone": "phone",
    "social_media": "socialMedia",
    "website": "website",
    "delivery_service": "deliveryService",
    "license_number": "licenseNumber",
    "operating_hours": "operatingHours",
}


def clean_profile_feed(api_requests: DataFrame) -> DataFrame:
    """Profile edits with readable bodies: contact fields trimmed (blank to null), dates validated.

    full_name and email are kept as sent, empty as null.
    """
    parsed = rq.parse(rq.of_kinds(api_requests, "profile_change")).filter(F.col("fields").isNotNull())
    trimmed = {
        out: blank_to_null(js_trim(rq.field(src))).alias(out) for out, src in PROFILE_FIELDS.items()
    }
    return parsed.select(
        "request_id",
        "seq",
        "user_id",
        blank_to_null(rq.field("fullName")).alias("full_name"),
        blank_to_null(rq.field("email")).alias("email"),
        *trimmed.values(),
        iso_date(js_trim(rq.field("establishedDate"))).alias("established_date"),
    )
