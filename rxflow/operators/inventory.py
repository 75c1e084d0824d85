"""Inventory and catalog maintenance from admin submissions in the request log.

Each change is a pure transform that returns new tables: a ``MERGE`` becomes
"last request per key by ``seq``" (a grouped ``max_by``), a left anti-join of
the old rows, and a union. Sequential rules that only look at the same key
(first request wins, not removed by an earlier request) are grouped
aggregates per key, never loops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.functions.columns import blank_to_null, iso_date, is_blank, stock_band, truthy_number
from rxflow.operators.feeds import clean_inventory_feed
from rxflow.operators.prefix import consecutive_ids
from rxflow.plans.checkpoints import cut_lineage
from rxflow.sources import requests as rq
from rxflow.sources.tables import Tables

ADMIN = "admin"
STUB_DESCRIPTION = "Inventory item: "
DEFAULT_COMPANY_ID = 1


def admin_submissions(t: Tables, api_requests: DataFrame | None = None) -> DataFrame:
    """Inventory upserts and edits from callers whose role is exactly ``admin``; others are ignored."""
    api = t.api_requests if api_requests is None else api_requests
    feed = clean_inventory_feed(api)
    admins = t.users.filter(F.col("role") == ADMIN).select("user_id")
    subs = feed.join(admins, "user_id", "left_semi").withColumn(
        "supplier_id", F.when(F.col("supplier_id") != 0, F.col("supplier_id"))
    )
    # Read several times downstream: parse the bodies once.
    return cut_lineage(t.spark, subs)


def assign_medicine_ids(requests: DataFrame, inventory: DataFrame, medicines: DataFrame) -> DataFrame:
    """Give requests without a medicine id new ids above every existing and requested id, in seq order."""
    requests = cut_lineage(requests.sparkSession, requests)
    top = (
        inventory.select(F.col("medicine_id").alias("x"))
        .unionByName(medicines.select(F.col("id").alias("x")))
        .unionByName(requests.select(F.col("medicine_id").alias("x")))
        .agg(F.coalesce(F.max("x"), F.lit(0)).cast("bigint").alias("_top"))
    )
    missing = requests.filter(F.col("medicine_id").isNull()).crossJoin(F.broadcast(top))
    numbered = consecutive_ids(missing, "_new_id", ["seq"], F.col("_top")).drop("_top")
    kept = requests.filter(F.col("medicine_id").isNotNull()).withColumn("assigned", F.lit(False))
    fresh = numbered.withColumn("medicine_id", F.col("_new_id")).drop("_new_id").withColumn(
        "assigned", F.lit(True)
    )
    return kept.unionByName(fresh)


def readable_upserts(api_requests: DataFrame) -> DataFrame:
    feed = clean_inventory_feed(api_requests)
    return feed.filter((F.col("mode") == "upsert") & (F.col("reject_reason").isNull() | (F.col("reject_reason") != "malformed_body")))


@dataclass(frozen=True)
class InventoryChange:
    tables: Tables
    applied: DataFrame  # accepted requests with their final medicine ids
    quarantine: DataFrame  # rejected requests with reject_reason


def _merge_rows(rows: DataFrame) -> DataFrame:
    stock = F.col("current_stock")
    return rows.select(
        "medicine_id", "medicine_name", "category", stock.alias("current_stock"), "expiry_date",
        stock_band(stock).alias("status"), stock.alias("total_quantity"), "supplier_id",
    )


def _last_per_id(rows: DataFrame) -> DataFrame:
    cols = [c for c in rows.columns if c not in ("medicine_id",)]
    latest = rows.groupBy("medicine_id").agg(F.max_by(F.struct(*cols), "seq").alias("r"))
    return latest.select("medicine_id", "r.*")


def backfill_medicines(applied_upserts: DataFrame, medicines: DataFrame, companies: DataFrame) -> DataFrame:
    """Stub catalog rows for upserted ids the catalog lacks, from each id's first request."""
    first = applied_upserts.groupBy("medicine_id").agg(
        F.min_by(F.struct("medicine_name", "price"), "seq").alias("f")
    )
    lowest = companies.agg(F.coalesce(F.min("company_id"), F.lit(DEFAULT_COMPANY_ID)).alias("company_id"))
    new = first.join(medicines.select(F.col("id").alias("medicine_id")), "medicine_id", "left_anti")
    return new.crossJoin(F.broadcast(lowest)).select(
        F.col("medicine_id").alias("id"),
        F.col("f.medicine_name").alias("name"),
        F.concat(F.lit(STUB_DESCRIPTION), F.col("f.medicine_name")).alias("description"),
        F.col("company_id").cast("bigint").alias("company_id"),
        F.lit(None).cast("date").alias("production_date"),
        F.lit(None).cast("date").alias("expiry_date"),
        F.col("f.price").cast("decimal(10,2)").alias("price"),
    )


def upsert_supplier_prices(links: DataFrame, medicine_suppliers: DataFrame) -> DataFrame:
    """Merge (medicine_id, supplier_id, seq, price) submissions into the supplier links.

    The last submission per pair wins; pairs not named keep their stored row.
    """
    last = links.groupBy("medicine_id", "supplier_id").agg(
        F.max_by("price", "seq").cast("decimal(10,2)").alias("supply_price")
    )
    kept = medicine_suppliers.join(last.select("medicine_id", "supplier_id"), ["medicine_id", "supplier_id"], "left_anti")
    return kept.unionByName(last)


def upsert_inventory(
    t: Tables, api_requests: DataFrame | None = None, submissions: DataFrame | None = None
) -> InventoryChange:
    """Merge admin stock submissions by medicine id, creating catalog stubs and supplier links."""
    subs = admin_submissions(t, api_requests) if submissions is None else submissions
    subs = subs.filter(F.col("mode") == "upsert")
    quarantine = subs.filter(F.col("reject_reason").isNotNull())
    ok = subs.filter(F.col("reject_reason").isNull())
    applied = assign_medicine_ids(ok, t.inventory, t.medicines)
    winners = _merge_rows(_last_per_id(applied.select(
        "medicine_id", "seq", "medicine_name", "category", "current_stock", "expiry_date", "supplier_id"
    )))
    inventory = t.inventory.join(winners.select("medicine_id"), "medicine_id", "left_anti").unionByName(winners)
    medicines = t.medicines.unionByName(backfill_medicines(applied, t.medicines, t.companies))
    links = applied.filter(F.col("supplier_id").isNotNull()).select("medicine_id", "supplier_id", "seq", "price")
    suppliers = upsert_supplier_prices(links, t.medicine_suppliers)
    tables = t.replace(inventory=inventory, medicines=medicines, medicine_suppliers=suppliers)
    return InventoryChange(tables, applied, quarantine)


def update_inventory(
    t: Tables, api_requests: DataFrame | None = None, submissions: DataFrame | None = None
) -> InventoryChange:
    """Admin edits by path id: overwrite existing rows only, reprice the catalog, upsert supplier links."""
    subs = admin_submissions(t, api_requests) if submissions is None else submissions
    subs = subs.filter(F.col("mode") == "update")
    quarantine = subs.filter(F.col("reject_reason").isNotNull())
    blank_as_null = {
        c: F.when(is_blank(c), F.lit(None).cast("string")).otherwise(F.col(c))
        for c in ("medicine_name", "category")
    }
    ok = subs.filter(F.col("reject_reason").isNull()).withColumns(blank_as_null)
    winners = _merge_rows(_last_per_id(ok.select(
        "medicine_id", "seq", "medicine_name", "category", "current_stock", "expiry_date", "supplier_id"
    )))
    existing = t.inventory.select("medicine_id")
    matched = winners.join(existing, "medicine_id", "left_semi")
    inventory = t.inventory.join(matched.select("medicine_id"), "medicine_id", "left_anti").unionByName(matched)
    reprice = ok.filter(F.col("price") != 0).groupBy("medicine_id").agg(F.max_by("price", "seq").alias("new_price"))
    medicines = t.medicines.join(reprice.withColumnRenamed("medicine_id", "id"), "id", "left").select(
        *[
            F.coalesce(F.col("new_price"), F.col("price")).cast("decimal(10,2)").alias("price") if c == "price" else F.col(c)
            for c in t.medicines.columns
        ]
    )
    links = ok.filter(F.col("supplier_id").isNotNull()).select("medicine_id", "supplier_id", "seq", "price")
    suppliers = upsert_supplier_prices(links, t.medicine_suppliers)
    tables = t.replace(inventory=inventory, medicines=medicines, medicine_suppliers=suppliers)
    return InventoryChange(tables, ok, quarantine)


def delete_inventory(t: Tables, api_requests: DataFrame | None = None) -> DataFrame:
    """Inventory without the rows named by admin delete requests (unknown ids are fine)."""
    api = t.api_requests if api_requests is None else api_requests
    deletes = rq.of_kinds(api, "inventory_delete").select("user_id", rq.route_target_id().alias("medicine_id"))
    admins = t.users.filter(F.col("role") == ADMIN).select("user_id")
    named = deletes.join(admins, "user_id", "left_semi").select("medicine_id").distinct()
    return t.inventory.join(named, "medicine_id", "left_anti")


def _known_callers(t: Tables, requests: DataFrame) -> DataFrame:
    return requests.join(t.users.select("user_id"), "user_id", "left_semi")


def medicine_requests(api_requests: DataFrame) -> DataFrame:
    """Requests to add a catalog medicine, with their fields and whether a needed one is ``missing``."""
    parsed = rq.parse(rq.of_kinds(api_requests, "medicine_add"))
    f = rq.field
    return parsed.select(
        "request_id", "seq", "ts", "user_id", F.col("fields").isNotNull().alias("readable"),
        truthy_number(f("ID")).alias("medicine_id"),
        f("Name").alias("name"), blank_to_null(f("Description")).alias("description"),
        truthy_number(f("CompanyID")).alias("company_id"),
        iso_date(f("ProductionDate")).alias("production_date"),
        iso_date(f("ExpiryDate")).alias("expiry_date"),
        truthy_number(f("Price"), "decimal(10,2)").alias("price"),
        (truthy_number(f("ID")).isNull() | f("Name").isNull() | (f("Name") == "")
         | truthy_number(f("CompanyID")).isNull()
         | truthy_number(f("Price"), "decimal(10,2)").isNull()).alias("missing"),
    )


def add_medicines(t: Tables, api_requests: DataFrame | None = None) -> tuple[DataFrame, Tables]:
    """Admit new catalog medicines in seq order: required fields, known maker, new id."""
    api = t.api_requests if api_requests is None else api_requests
    rows = _known_callers(t, medicine_requests(api))
    companies = t.companies.select("company_id", F.lit(True).alias("known_company"))
    existing = t.medicines.select(F.col("id").alias("medicine_id"), F.lit(True).alias("exists"))
    checked = rows.join(companies, "company_id", "left").join(existing, "medicine_id", "left")
    static = (
        F.when(~F.col("readable"), "malformed")
        .when(F.col("missing"), "missing_field")
        .when(F.col("known_company").isNull(), "unknown_company")
        .when(F.col("exists"), "duplicate_id")
    )
    checked = checked.withColumn("static", static)
    first = checked.filter(F.col("static").isNull()).groupBy("medicine_id").agg(F.min("seq").alias("first_seq"))
    outcome = F.coalesce(
        F.col("static"), F.when(F.col("seq") == F.col("first_seq"), "added").otherwise("duplicate_id")
    )
    decided = cut_lineage(t.spark, checked.join(first, "medicine_id", "left").withColumn("outcome", outcome))
    outcomes = decided.select(
        "request_id", "seq", F.when(F.col("readable"), F.col("medicine_id")).alias("medicine_id"), "outcome"
    )
    added = decided.filter(F.col("outcome") == "added").select(
        F.col("medicine_id").alias("id"), "name", "description", "company_id", "production_date",
        "expiry_date", "price",
    )
    return outcomes, t.replace(medicines=t.medicines.unionByName(added))


def delete_medicines(t: Tables, api_requests: DataFrame | None = None) -> tuple[DataFrame, Tables]:
    """Delete catalog medicines in seq order, cascading through lines, lots, links, stock and alerts."""
    api = t.api_requests if api_requests is None else api_requests
    requests = _known_callers(t, rq.of_kinds(api, "medicine_delete")).select(
        "request_id", "seq", rq.route_target_id().alias("medicine_id")
    )
    existing = t.medicines.select(F.col("id").alias("medicine_id")).distinct()
    first = requests.join(existing, "medicine_id", "left_semi").groupBy("medicine_id").agg(
        F.min("seq").alias("first_seq")
    )
    first = cut_lineage(t.spark, first)
    lines = t.order_items.join(first, "medicine_id", "left_semi").groupBy("medicine_id").agg(F.count(F.lit(1)).alias("n_lines"))
    decided = requests.join(first, "medicine_id", "left").join(lines, "medicine_id", "left")
    deleted = F.coalesce(F.col("seq") == F.col("first_seq"), F.lit(False))
    outcomes = decided.select(
        "request_id", "seq", "medicine_id",
        F.when(deleted, "deleted").otherwise("not_found").alias("outcome"),
        F.when(deleted, F.coalesce(F.col("n_lines"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
            "removed_lines"
        ),
    )
    gone = first.select("medicine_id")
    tables = t.replace(
        medicines=t.medicines.join(gone.withColumnRenamed("medicine_id", "id"), "id", "left_anti"),
        order_items=t.order_items.join(gone, "medicine_id", "left_anti"),
        medicine_batches=t.medicine_batches.join(gone, "medicine_id", "left_anti"),
        medicine_suppliers=t.medicine_suppliers.join(gone, "medicine_id", "left_anti"),
        inventory=t.inventory.join(gone, "medicine_id", "left_anti"),
        medicine_alerts=t.medicine_alerts.join(gone, "medicine_id", "left_anti"),
    )
    return outcomes, tables
