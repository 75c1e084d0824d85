"""Stock and catalog changes of the request log, applied one after another.

Upserts, edits and deletes of stock rows, added medicines and deleted ones all depend on whether their medicine
is in the catalog or in stock at that moment. Both only depend on the last request before that set or removed it,
so each request finds them with a forward fill along the log, and no request has to wait for another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.functions.columns import is_blank, stock_band
from rxflow.operators.feeds import clean_inventory_feed
from rxflow.operators.inventory import (
    ADMIN,
    DEFAULT_COMPANY_ID,
    STUB_DESCRIPTION,
    assign_medicine_ids,
    medicine_requests,
    readable_upserts,
)
from rxflow.operators.prefix import running_last, seq_chunk
from rxflow.plans.checkpoints import cut_lineage
from rxflow.sources import requests as rq
from rxflow.sources.tables import Tables, created_seq

UPSERT, UPDATE, REMOVE, ADD, DROP = "upsert", "update", "remove", "add", "drop"


@dataclass(frozen=True)
class CatalogLog:
    """Every applied stock and catalog request, with what it found and what it did."""

    events: DataFrame  # request_id, seq, kind, medicine_id, row, in_catalog, in_stock (before the request)
    rejected: DataFrame  # request_id, seq, mode, medicine_id, reject_reason

    def stock_writes(self) -> DataFrame:
        """``medicine_id``, ``seq``, ``request_id``, ``kind`` and the new ``stock`` row (null: removed) of each write."""
        writes = (F.col("kind") == UPSERT) | (F.col("in_stock") & (F.col("kind").isin(UPDATE, REMOVE) | dropped()))
        return self.events.filter(writes).select("medicine_id", "seq", "request_id", "kind", stock_row().alias("stock"))

    def drops(self) -> DataFrame:
        """Medicines taken out of the catalog with all that refers to them, at the last such request: medicine_id, seq."""
        return self.events.filter(dropped()).groupBy("medicine_id").agg(F.max("seq").alias("dropped_at"))


def dropped():
    return (F.col("kind") == DROP) & F.col("in_catalog")


def stock_row():
    r = F.col("row")
    stock = r["current_stock"]
    return F.when(
        F.col("kind").isin(UPSERT, UPDATE),
        F.struct(
            r["name"].alias("medicine_name"), r["category"].alias("category"), stock.alias("current_stock"),
            r["expiry_date"].alias("expiry_date"), stock_band(stock).alias("status"), stock.alias("total_quantity"),
            r["supplier_id"].alias("supplier_id"),
        ),
    )


def _rows(requests: DataFrame, kind: str) -> DataFrame:
    """Requests with their fields as one ``row``, the same for all kinds."""
    fields = (
        "name string, category string, current_stock int, expiry_date date, supplier_id bigint, price decimal(10,2), "
        "description string, company_id bigint, production_date date"
    )
    columns = [
        (F.col(name) if name in requests.columns else F.lit(None)).cast(type_name).alias(name)
        for name, type_name in (part.split(" ") for part in fields.split(", "))
    ]
    return requests.select("request_id", "seq", F.lit(kind).alias("kind"), "medicine_id", F.struct(*columns).alias("row"))


def follow_catalog(t: Tables, api_requests: DataFrame | None = None) -> CatalogLog:
    """Apply the log's stock and catalog requests to the tables as all earlier ones left them.

    Callers count from the ``created_seq`` of their account, if it has one.
    """
    api = t.api_requests if api_requests is None else api_requests
    callers = t.users.select("user_id", "role", created_seq(t.users).alias("_since"))

    def of_callers(requests: DataFrame, admins: bool) -> DataFrame:
        allowed = requests.join(callers, "user_id").filter(F.col("_since") < F.col("seq"))
        return (allowed.filter(F.col("role") == ADMIN) if admins else allowed).drop("role", "_since")

    feed = of_callers(clean_inventory_feed(api), admins=True).withColumnRenamed("medicine_name", "name")
    feed = cut_lineage(t.spark, feed.withColumn("supplier_id", F.when(F.col("supplier_id") != 0, F.col("supplier_id"))))
    usable = feed.filter(F.col("reject_reason").isNull())
    ids = assign_medicine_ids(readable_upserts(api).select("request_id", "seq", "medicine_id"), t.inventory, t.medicines)
    upserts = usable.filter(F.col("mode") == "upsert").drop("medicine_id").join(ids.select("request_id", "medicine_id"), "request_id")
    blank_as_null = {c: F.when(~is_blank(c), F.col(c)) for c in ("name", "category")}
    updates = usable.filter(F.col("mode") == "update").withColumns(blank_as_null)
    removals = rq.of_kinds(api, "inventory_delete").select("request_id", "seq", "user_id", rq.route_target_id().alias("medicine_id"))
    drops = rq.of_kinds(api, "medicine_delete").select("request_id", "seq", "user_id", rq.route_target_id().alias("medicine_id"))
    companies = t.companies.select("company_id")
    adds = medicine_requests(api).filter(F.col("readable") & ~F.col("missing")).join(companies, "company_id", "left_semi")
    events = (
        _rows(upserts, UPSERT)
        .unionByName(_rows(updates, UPDATE))
        .unionByName(_rows(of_callers(removals, admins=True), REMOVE))
        .unionByName(_rows(of_callers(adds, admins=False), ADD))
        .unionByName(_rows(of_callers(drops, admins=False), DROP))
    )

    known = t.medicines.select(F.col("id").alias("medicine_id"), F.lit(True).alias("_known")).distinct()
    stocked = t.inventory.select("medicine_id", F.lit(True).alias("_stocked")).distinct()
    found = events.join(known, "medicine_id", "left").join(stocked, "medicine_id", "left")
    enters = F.when(F.col("kind").isin(UPSERT, ADD), True).when(F.col("kind") == DROP, False)
    found = running_last(found, ["medicine_id"], "seq", seq_chunk("seq"), {"_entered": enters}, earlier=True)
    found = found.withColumn("in_catalog", F.coalesce("_entered", "_known", F.lit(False)))
    fills = F.when(F.col("kind") == UPSERT, True).when((F.col("kind") == REMOVE) | dropped(), False)
    found = running_last(found, ["medicine_id"], "seq", seq_chunk("seq"), {"_filled": fills}, earlier=True)
    found = found.withColumn("in_stock", F.coalesce("_filled", "_stocked", F.lit(False)))
    events = cut_lineage(t.spark, found.drop("_known", "_stocked", "_entered", "_filled"))
    rejected = feed.filter(F.col("reject_reason").isNotNull()).select("request_id", "seq", "mode", "medicine_id", "reject_reason")
    return CatalogLog(events, rejected)


def final_stock(t: Tables, log: CatalogLog) -> DataFrame:
    """The stock rows that the last write of each medicine left, with the ``stock_since`` it took effect at."""
    last = log.stock_writes().groupBy("medicine_id").agg(F.max_by(F.struct("stock", "seq"), "seq").alias("w"))
    written = last.filter("w.stock is not null").select("medicine_id", "w.stock.*", F.col("w.seq").alias("stock_since"))
    kept = t.inventory.join(last, "medicine_id", "left_anti").withColumn("stock_since", F.lit(-1).cast("bigint"))
    return kept.unionByName(written)


def final_medicines(t: Tables, log: CatalogLog) -> DataFrame:
    """The catalog after the log: given or new rows that no later request dropped, at their last price."""
    lowest = t.companies.agg(F.coalesce(F.min("company_id"), F.lit(DEFAULT_COMPANY_ID)).alias("lowest_company"))
    stub = F.col("kind") == UPSERT
    row = F.col("row")
    created = log.events.filter(F.col("kind").isin(UPSERT, ADD) & ~F.col("in_catalog")).crossJoin(F.broadcast(lowest))
    columns = {
        "name": row["name"],
        "description": F.when(stub, F.concat(F.lit(STUB_DESCRIPTION), row["name"])).otherwise(row["description"]),
        "company_id": F.when(stub, F.col("lowest_company")).otherwise(row["company_id"]),
        "production_date": row["production_date"],
        "expiry_date": F.when(~stub, row["expiry_date"]),
        "price": row["price"],
    }
    newest = created.groupBy("medicine_id").agg(
        F.max_by(F.struct(*[c.alias(name) for name, c in columns.items()]), "seq").alias("r"), F.max("seq").alias("since")
    )
    new = newest.select(F.col("medicine_id").alias("id"), "r.*", "since")
    drops = log.drops().withColumnRenamed("medicine_id", "id")
    given = t.medicines.join(drops, "id", "left_anti").withColumn("since", F.lit(-1).cast("bigint"))
    alive = given.unionByName(new.join(drops, "id", "left").filter("dropped_at is null or dropped_at < since").drop("dropped_at"))
    repriced = log.events.filter((F.col("kind") == UPDATE) & F.col("in_catalog") & (row["price"] != 0))
    prices = repriced.groupBy(F.col("medicine_id").alias("id")).agg(
        F.max_by(row["price"], "seq").alias("new_price"), F.max("seq").alias("priced_at")
    )
    price = F.when(F.col("priced_at") > F.col("since"), F.col("new_price")).otherwise(F.col("price")).alias("price")
    return alive.join(prices, "id", "left").select(*[price if c == "price" else F.col(c) for c in t.medicines.columns])


def final_links(t: Tables, log: CatalogLog) -> DataFrame:
    """The supplier price links after the log: the last price of each pair since its medicine was dropped."""
    sent = log.events.filter(F.col("kind").isin(UPSERT, UPDATE) & F.col("row.supplier_id").isNotNull())
    last = sent.groupBy("medicine_id", F.col("row.supplier_id").alias("supplier_id")).agg(
        F.max_by("row.price", "seq").cast("decimal(10,2)").alias("supply_price"), F.max("seq").alias("since")
    )
    drops = log.drops()
    new = last.join(drops, "medicine_id", "left").filter("dropped_at is null or dropped_at < since")
    pair = ["medicine_id", "supplier_id"]
    kept = t.medicine_suppliers.join(drops, "medicine_id", "left_anti").join(new, pair, "left_anti")
    return kept.unionByName(new.select(*t.medicine_suppliers.columns))


def apply_catalog(t: Tables, log: CatalogLog) -> Tables:
    """All tables that stock and catalog requests change, as the log leaves them."""
    without = lambda name: t[name].join(log.drops(), "medicine_id", "left_anti").select(*t[name].columns)
    return t.replace(
        inventory=final_stock(t, log).select(*t.inventory.columns),
        medicines=final_medicines(t, log),
        medicine_suppliers=final_links(t, log),
        **{name: without(name) for name in ("order_items", "medicine_batches", "medicine_alerts")},
    )
