"""Customer-facing reports over orders, invoices, accounts and points, for all users at once.

The application answers these one user at a time (one statement per order
for order lines); here each is one plan over whole tables. Per-user figures
are grouped aggregates that combine map-side before the shuffle, so a user
with a large share of the orders costs one partial row per task, not one
oversized group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.functions.columns import folded
from rxflow.operators.stock import stock_kpis, timestamp_literal, top_stock_alerts
from rxflow.sources import requests as rq
from rxflow.sources.tables import Tables

ITEM_FIELDS = ("order_item_id", "medicine_id", "medicine_name", "quantity", "unit_price")


def order_history(t: Tables, user_id: int | None = None, ordered: bool = True) -> DataFrame:
    """Every purchase order with pharmacy, supplier and invoice; two invoices give two rows."""
    orders = t.purchase_orders
    if user_id is not None:
        orders = orders.filter(F.col("user_id") == user_id)
    pharmacies = t.pharmacies.select(F.col("id").alias("pharmacy_id"), F.col("name").alias("pharmacy_name"))
    suppliers = t.suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    invoices = t.invoices.select("order_id", "invoice_id", "invoice_date", "payment_status").filter(
        F.col("order_id").isNotNull()
    )
    out = (
        orders.join(pharmacies, "pharmacy_id", "left")
        .join(suppliers, "supplier_id", "left")
        .join(invoices, "order_id", "left")
        .select(
            "order_id", "user_id", "pharmacy_id", "supplier_id", "pharmacy_name", "supplier_name",
            "order_date", "total_amount", "payment_status", "invoice_date", "invoice_id",
        )
    )
    if ordered:
        out = out.orderBy(F.col("order_date").desc_nulls_last(), "order_id", "invoice_id")
    return out


ORDER_HISTORY_SQL = """
SELECT o.order_id, o.user_id, o.pharmacy_id, o.supplier_id, p.name AS pharmacy_name,
       s.name AS supplier_name, o.order_date, o.total_amount, i.payment_status, i.invoice_date,
       i.invoice_id
FROM purchase_orders o
LEFT JOIN pharmacies p ON p.id = o.pharmacy_id
LEFT JOIN suppliers s ON s.supplier_id = o.supplier_id
LEFT JOIN invoices i ON i.order_id = o.order_id
"""


def order_lines(t: Tables) -> DataFrame:
    """Per order id: its lines as a list ordered by line id, with medicine names."""
    names = t.medicines.select(F.col("id").alias("medicine_id"), F.col("name").alias("medicine_name"))
    # Lines without an order belong to no list; they would all gather in one.
    lines = t.order_items.where("order_id is not null").join(names, "medicine_id", "left")
    return lines.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(*ITEM_FIELDS))).alias("items")
    )


def _empty_items() -> Column:
    return F.array().cast(
        "array<struct<order_item_id:bigint,medicine_id:bigint,medicine_name:string,"
        "quantity:int,unit_price:decimal(10,2)>>"
    )


def orders_with_items(t: Tables, user_id: int | None = None) -> DataFrame:
    """Order history rows with each order's lines nested, from one grouped join."""
    history = order_history(t, user_id, ordered=False)
    items = F.coalesce(F.col("items"), _empty_items())
    return (
        history.join(order_lines(t), "order_id", "left")
        .withColumn("items", items)
        .select(
            "order_id", "invoice_id", "user_id", "order_date", "total_amount", "payment_status",
            "items", F.size("items").cast("int").alias("item_count"),
        )
    )


def invoice_history(t: Tables, user_id: int | None = None, ordered: bool = True) -> DataFrame:
    """Invoices whose order exists, with order date, owner and pharmacy name."""
    orders = t.purchase_orders.select(
        "order_id", "order_date", "user_id", "pharmacy_id"
    )
    if user_id is not None:
        orders = orders.filter(F.col("user_id") == user_id)
    pharmacies = t.pharmacies.select(F.col("id").alias("pharmacy_id"), F.col("name").alias("pharmacy_name"))
    out = (
        t.invoices.join(orders, "order_id", "inner")
        .join(pharmacies, "pharmacy_id", "left")
        .select(
            "invoice_id", "order_id", "invoice_date", "total_amount", "payment_status",
            "order_date", "user_id", "pharmacy_name",
        )
    )
    if ordered:
        out = out.orderBy(F.col("invoice_date").desc(), "invoice_id")
    return out


INVOICE_HISTORY_SQL = """
SELECT i.invoice_id, i.order_id, i.invoice_date, i.total_amount, i.payment_status, o.order_date,
       o.user_id, p.name AS pharmacy_name
FROM invoices i JOIN purchase_orders o ON o.order_id = i.order_id
LEFT JOIN pharmacies p ON p.id = o.pharmacy_id
"""


def invoice_details(t: Tables, lookups: DataFrame | None = None) -> DataFrame:
    """Answer invoice lookups, showing an invoice only to the owner of its order.

    ``lookups`` has ``request_id``, ``invoice_id`` and the caller's ``user_id``;
    by default every ``GET /api/invoices/{id}`` request in the log.
    """
    if lookups is None:
        lookups = rq.of_kinds(t.api_requests, "invoice_lookup").select(
            "request_id", rq.route_target_id().alias("invoice_id"), "user_id"
        )
    visible = invoice_history(t, ordered=False).withColumn("found", F.lit(True))
    joined = lookups.join(visible, ["invoice_id", "user_id"], "left")
    return joined.select(
        "request_id", "invoice_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "order_id", "invoice_date", "total_amount", "payment_status", "order_date", "pharmacy_name",
    )


INVOICE_DETAILS_SQL = """
WITH lookups AS (
  SELECT DISTINCT request_id, user_id,
         CAST(regexp_extract(path, '^/api/invoices/([0-9]+)$', 1) AS BIGINT) AS invoice_id
  FROM api_requests WHERE method = 'GET' AND regexp_matches(path, '^/api/invoices/[0-9]+$')),
h AS (
  SELECT i.invoice_id, i.order_id, i.invoice_date, i.total_amount, i.payment_status, o.order_date,
         o.user_id, p.name AS pharmacy_name
  FROM invoices i JOIN purchase_orders o ON o.order_id = i.order_id
  LEFT JOIN pharmacies p ON p.id = o.pharmacy_id)
SELECT l.request_id, l.invoice_id, h.invoice_id IS NOT NULL AS found, h.order_id, h.invoice_date,
       h.total_amount, h.payment_status, h.order_date, h.pharmacy_name
FROM lookups l LEFT JOIN h ON h.invoice_id = l.invoice_id AND h.user_id = l.user_id
"""


def _midnight(c: str) -> Column:
    return F.col(c).cast("timestamp")


def pending_orders(t: Tables, as_of: str | datetime, days: int = 30) -> DataFrame:
    """Per user, orders from the last ``days`` days (no upper bound) with no paid invoice."""
    cutoff = F.timestamp_add("DAY", F.lit(-days), timestamp_literal(as_of))
    recent = t.purchase_orders.filter(
        F.col("user_id").isNotNull() & (_midnight("order_date") >= cutoff)
    ).select("order_id", "user_id")
    paid = t.invoices.filter(folded("payment_status") == "paid").select("order_id")
    counts = recent.join(paid, "order_id", "left_anti").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return t.users.select("user_id").join(counts, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pending_orders")
    )


PENDING_ORDERS_SQL = """
WITH recent AS (
  SELECT o.order_id, o.user_id FROM purchase_orders o
  WHERE o.user_id IS NOT NULL AND CAST(o.order_date AS TIMESTAMP) >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
    AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.order_id = o.order_id AND lower(rtrim(i.payment_status)) = 'paid')),
c AS (SELECT user_id, count(*) AS n FROM recent GROUP BY user_id)
SELECT u.user_id, COALESCE(c.n, 0) AS pending_orders FROM users u LEFT JOIN c ON c.user_id = u.user_id
"""


def order_stats(t: Tables, as_of: str | datetime) -> DataFrame:
    """Per user: distinct orders, orders in the trailing calendar month, medicines carried.

    ``orders_this_month`` is null for a user without orders; ``total_medicines``
    is one global figure joined to every user from a one-row aggregate.
    """
    cutoff = F.timestamp_add("MONTH", F.lit(-1), timestamp_literal(as_of))
    per_user = (
        t.purchase_orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum(F.when(_midnight("order_date") >= cutoff, 1).otherwise(0)).cast("bigint").alias(
                "orders_this_month"
            ),
        )
    )
    medicines = t.medicine_batches.agg(F.count_distinct("medicine_id").alias("total_medicines"))
    return (
        t.users.select("user_id")
        .join(per_user, "user_id", "left")
        .crossJoin(F.broadcast(medicines))
        .select(
            "user_id",
            F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
            "orders_this_month",
            F.col("total_medicines").cast("bigint").alias("total_medicines"),
        )
    )


ORDER_STATS_SQL = """
WITH per_user AS (
  SELECT user_id, count(DISTINCT order_id) AS total_orders,
         sum(CASE WHEN CAST(order_date AS TIMESTAMP) >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS orders_this_month
  FROM purchase_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, COALESCE(p.total_orders, 0) AS total_orders, p.orders_this_month,
       (SELECT count(DISTINCT medicine_id) FROM medicine_batches) AS total_medicines
FROM users u LEFT JOIN per_user p ON p.user_id = u.user_id
"""

PHARMACY_FIELDS = (
    "id", "name", "address", "phone", "email", "social_media", "website", "delivery_service",
    "license_number", "operating_hours", "established_date",
)


def pharmacy_by_email(pharmacies: DataFrame) -> DataFrame:
    """Per e-mail key (case and trailing spaces ignored), the pharmacy with the lowest id."""
    return (
        pharmacies.filter(F.col("email").isNotNull())
        .groupBy(folded("email").alias("email_key"))
        .agg(F.min(F.struct(*PHARMACY_FIELDS)).alias("pharmacy"))
    )


def user_profiles(t: Tables, as_of: str | datetime) -> DataFrame:
    """Per user: account with points, the pharmacy sharing its e-mail, and order statistics."""
    users = t.users.withColumn("email_key", folded("email"))
    stats = order_stats(t, as_of)
    return (
        users.join(pharmacy_by_email(t.pharmacies), "email_key", "left")
        .join(stats, "user_id", "left")
        .select(
            "user_id",
            F.struct(
                "user_id", "username", "email", "full_name", "role",
                F.coalesce(F.col("reward_points"), F.lit(0)).cast("bigint").alias("reward_points"),
            ).alias("user"),
            "pharmacy",
            F.struct("total_orders", "orders_this_month", "total_medicines").alias("stats"),
        )
    )


USER_PROFILES_SQL = """
WITH ph AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(email)) ORDER BY id) AS rn
                 FROM pharmacies WHERE email IS NOT NULL) WHERE rn = 1),
per_user AS (
  SELECT user_id, count(DISTINCT order_id) AS total_orders,
         sum(CASE WHEN CAST(order_date AS TIMESTAMP) >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS orders_this_month
  FROM purchase_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id,
       struct_pack(user_id := u.user_id, username := u.username, email := u.email,
                   full_name := u.full_name, role := u.role,
                   reward_points := COALESCE(u.reward_points, 0)) AS "user",
       CASE WHEN ph.id IS NOT NULL THEN struct_pack(id := ph.id, name := ph.name, address := ph.address,
                   phone := ph.phone, email := ph.email, social_media := ph.social_media,
                   website := ph.website, delivery_service := ph.delivery_service,
                   license_number := ph.license_number, operating_hours := ph.operating_hours,
                   established_date := ph.established_date) END AS pharmacy,
       struct_pack(total_orders := COALESCE(p.total_orders, 0), orders_this_month := p.orders_this_month,
                   total_medicines := (SELECT count(DISTINCT medicine_id) FROM medicine_batches)) AS stats
FROM users u
LEFT JOIN ph ON lower(rtrim(ph.email)) = lower(rtrim(u.email))
LEFT JOIN per_user p ON p.user_id = u.user_id
"""


def dashboard_summary(t: Tables, as_of: str | datetime, k: int = 5) -> DataFrame:
    """One dashboard row per user: stock counters, own pending orders, top alerts, points.

    The counters and the alert list are one-row aggregates attached to every
    user with a broadcast of that single row.
    """
    alerts = top_stock_alerts(t, as_of, k).agg(
        F.array_sort(
            F.collect_list(
                F.struct("rank", "alert_id", "medicine_name", "quantity", "alert_message", "severity")
            )
        ).alias("ranked")
    ).select(
        F.transform(
            F.col("ranked"),
            lambda a: F.struct(
                a["alert_id"].alias("alert_id"),
                a["medicine_name"].alias("medicine_name"),
                a["quantity"].alias("quantity"),
                a["alert_message"].alias("alert_message"),
                a["severity"].alias("severity"),
            ),
        ).alias("alerts")
    )
    shared = stock_kpis(t).crossJoin(alerts)
    pending = pending_orders(t, as_of)
    return (
        t.users.select("user_id", "reward_points")
        .join(pending, "user_id", "left")
        .crossJoin(F.broadcast(shared))
        .select(
            "user_id", "critical_alerts", "low_stock", "total_meds",
            F.coalesce(F.col("pending_orders"), F.lit(0)).cast("bigint").alias("pending_orders"),
            "alerts",
            F.coalesce(F.col("reward_points"), F.lit(0)).cast("bigint").alias("points_balance"),
        )
    )


def loyalty_balances(t: Tables) -> DataFrame:
    """Stored points balance per user, missing read as zero (never recomputed)."""
    return t.users.select(
        "user_id", "username", F.coalesce(F.col("reward_points"), F.lit(0)).cast("bigint").alias("balance")
    )


LOYALTY_BALANCES_SQL = """
SELECT user_id, username, COALESCE(reward_points, 0) AS balance FROM users
"""


def loyalty_history(ledger: DataFrame, users: DataFrame | None = None, user_id: int | None = None) -> DataFrame:
    """Points ledger rows, newest first, typed earned, redeemed or other.

    ``ledger`` has the ``reward_points`` layout. With ``users`` the account's
    username is attached; rows of unknown users are kept.
    """
    if user_id is not None:
        ledger = ledger.filter(F.col("user_id") == user_id)
    earned = F.coalesce(F.col("points_earned"), F.lit(0))
    redeemed = F.coalesce(F.col("points_redeemed"), F.lit(0))
    out = ledger.withColumn(
        "type", F.when(earned > 0, "earned").when(redeemed > 0, "redeemed").otherwise("other")
    )
    if users is not None:
        out = out.join(users.select("user_id", "username"), "user_id", "left")
    return out.orderBy(F.col("transaction_date").desc(), F.col("reward_point_id").desc())


def order_documents(t: Tables) -> DataFrame:
    """Each purchase order and its lines as one JSON document, null fields kept."""
    items = F.coalesce(F.col("items"), _empty_items())
    docs = t.purchase_orders.join(order_lines(t), "order_id", "left").withColumn("items", items)
    document = F.to_json(
        F.struct(
            "order_id", "user_id", "pharmacy_id", "supplier_id",
            F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
            "total_amount", F.size("items").alias("item_count"), "items",
        ),
        {"ignoreNullFields": "false"},
    )
    return docs.select("order_id", document.alias("document"))


def write_order_documents(documents: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the documents as JSON lines (one order per line) under a new ``path``."""
    documents.select("document").write.mode(mode).text(path)


def table_row_counts(t: Tables, names: tuple[str, ...] | None = None) -> DataFrame:
    """Row counts of the named tables (repeated rows included), one row per table."""
    from rxflow.sources.tables import ALL_TABLES

    names = names or ALL_TABLES
    frames = [
        t[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}"
    for n in (
        "companies", "suppliers", "medicines", "medicine_suppliers", "inventory", "medicine_batches",
        "users", "pharmacies", "purchase_orders", "order_items", "invoices", "api_requests",
    )
)


ORDERS_WITH_ITEMS_SQL = """
WITH lines AS (
  SELECT oi.order_id,
         list(struct_pack(order_item_id := oi.order_item_id, medicine_id := oi.medicine_id,
                          medicine_name := m.name, quantity := oi.quantity, unit_price := oi.unit_price)
              ORDER BY oi.order_item_id) AS items
  FROM order_items oi LEFT JOIN medicines m ON m.id = oi.medicine_id GROUP BY oi.order_id)
SELECT o.order_id, i.invoice_id, o.user_id, o.order_date, o.total_amount, i.payment_status,
       COALESCE(l.items, []) AS items, CAST(len(COALESCE(l.items, [])) AS INTEGER) AS item_count
FROM purchase_orders o
LEFT JOIN invoices i ON i.order_id = o.order_id
LEFT JOIN lines l ON l.order_id = o.order_id
"""
