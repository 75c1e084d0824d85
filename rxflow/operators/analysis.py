"""Planning and audit reports: sales, buying, expiry risk, settlement differences and lot recalls."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.operators.allocation import allocate, demand_intervals, fefo_lots, lot_chunk
from rxflow.operators.orders import OrderRun
from rxflow.operators.payments import PAID, donation_amount
from rxflow.operators.prefix import running_min, running_sum
from rxflow.sources.tables import Tables


def recent_demand(t: Tables, as_of: date, days: int) -> DataFrame:
    """Per medicine, the positive quantities of orders in the `days` before `as_of`."""
    since = F.date_sub(F.lit(as_of), days)
    orders = t.purchase_orders.where((F.col("order_date") >= since) & (F.col("order_date") < F.lit(as_of)))
    lines = t.order_items.where((F.col("quantity") > 0) & F.col("medicine_id").isNotNull())
    sold = lines.join(orders.select("order_id"), "order_id").groupBy("medicine_id")
    return sold.agg(F.sum("quantity").cast("bigint").alias("demand"))


def sales_report(t: Tables) -> DataFrame:
    """Orders, units and revenue per month and manufacturer, with subtotals of each and the total."""
    makers = t.medicines.select(F.col("id").alias("medicine_id"), "company_id")
    orders = t.purchase_orders.where("order_date is not null").select("order_id", F.trunc("order_date", "month").alias("month"))
    value = F.col("quantity") * F.coalesce("unit_price", F.lit(0))
    lines = t.order_items.join(orders, "order_id").join(makers, "medicine_id", "left").withColumn("value", value)
    details = lines.groupBy("month", "company_id").agg(F.sum("quantity").alias("units"), F.sum("value").alias("value"))
    sums = details.cube("month", "company_id").agg(
        F.grouping_id().cast("int").alias("g"), F.sum("units").alias("units"), F.sum("value").alias("value")
    )
    # Each order names the levels that it counts for, so that no task holds the orders of a level to tell them apart.
    key = lambda g, month, company: F.struct(F.lit(g).alias("g"), month.alias("month"), company.alias("company_id"))
    no_month, no_company = F.lit(None).cast("date"), F.lit(None).cast(t.medicines.schema["company_id"].dataType)
    levels = lambda k: F.array(
        key(0, k["month"], k["company_id"]), key(1, k["month"], no_company), key(2, no_month, k["company_id"]), key(3, no_month, no_company)
    )
    of_order = lines.groupBy("order_id").agg(F.collect_set(F.struct("month", "company_id")).alias("keys"))
    counted = of_order.select(F.explode(F.array_distinct(F.flatten(F.transform("keys", levels)))).alias("k"))
    orders_of = counted.groupBy("k").agg(F.count("*").alias("orders")).select("k.*", "orders")
    sums = sums.unionByName(orders_of, allowMissingColumns=True).groupBy("g", "month", "company_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("value").cast("decimal(20,2)").alias("revenue"),
    ).where("orders > 0")
    level = F.when(F.col("g") == 0, "detail").when(F.col("g") == 1, "month").when(F.col("g") == 2, "company").otherwise("total")
    names = t.companies.select("company_id", F.col("name").alias("company_name"))
    return sums.join(names, "company_id", "left").select(
        level.alias("level"), "month", "company_id", "company_name", "orders", "units", "revenue"
    )


def restock_plan(t: Tables, as_of: date, days: int = 90) -> DataFrame:
    """Medicines whose stock is below recent demand, with what to buy and the cheapest supplier.

    Links without a positive price rank last; ties go to the lowest supplier id.
    """
    price = F.when(F.col("supply_price") > 0, F.col("supply_price"))
    links = t.medicine_suppliers.select(
        "medicine_id", F.struct(price.isNull().alias("unknown"), price.alias("unit_cost"), "supplier_id").alias("link")
    )
    cheapest = links.groupBy("medicine_id").agg(F.min("link").alias("link")).select("medicine_id", "link.unit_cost", "link.supplier_id")
    stock = t.inventory.select("medicine_id", F.greatest(F.col("current_stock"), F.lit(0)).alias("stock"))
    short = (
        recent_demand(t, as_of, days)
        .join(stock, "medicine_id", "left")
        .withColumn("stock", F.coalesce("stock", F.lit(0)).cast("int"))
        .where("demand > stock")
        .withColumn("buy", F.col("demand") - F.col("stock"))
    )
    names = t.suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    return (
        short.join(cheapest, "medicine_id", "left")
        .join(names, "supplier_id", "left")
        .select(
            "medicine_id", "demand", "stock", "buy", "supplier_id", "supplier_name", "unit_cost",
            (F.col("buy") * F.col("unit_cost")).cast("decimal(20,2)").alias("cost"),
        )
    )


def expiry_risk(t: Tables, as_of: date, days: int = 90) -> DataFrame:
    """Lots that will partly expire unsold at the recent rate of sale, and the value lost.

    Lots are used up by expiry date. By a lot's expiry at most its medicine's sales until then can have left
    (`room`); what has left after k lots is the least, over all lots up to k, of that lot's room plus all later
    lots' quantities. So a running sum and a running minimum replace a walk over the lots, and both are cut into
    chunks, so that the lots of a popular medicine are spread over many tasks.
    """
    lots = t.medicine_batches.where("quantity > 0 and medicine_id is not null")
    undated = lots.where("expiry_date is null").groupBy("medicine_id").agg(F.sum("quantity").cast("bigint").alias("undated"))
    left = F.greatest(F.datediff("expiry_date", F.lit(as_of)), F.lit(0))
    placed = (
        lots.where("expiry_date is not null")
        .join(undated, "medicine_id", "left")
        .join(recent_demand(t, as_of, days), "medicine_id", "left")
        .withColumn("undated", F.coalesce("undated", F.lit(0).cast("bigint")))
        .withColumn("room", F.greatest("undated", F.floor(F.coalesce("demand", F.lit(0)) * left / days)))
    )
    order = ["expiry_date", "batch_id"]
    summed = running_sum(placed, ["medicine_id"], order, lot_chunk(), {"before": "quantity"})
    spare = F.col("room") - F.col("before") - F.col("quantity")
    limited = running_min(summed, ["medicine_id"], order, lot_chunk(), "least_spare", spare)
    limit = F.least("undated", "least_spare")
    wasted = limited.withColumn("wasted", (limit - F.least(limit, spare)).cast("bigint")).where("wasted > 0")
    prices = t.medicines.select(F.col("id").alias("medicine_id"), "price")
    return wasted.join(prices, "medicine_id", "left").select(
        "batch_id", "medicine_id", "expiry_date", "quantity", "wasted",
        (F.col("wasted") * F.col("price")).cast("decimal(20,2)").alias("loss"),
    )


def _differences(kind: str, due: DataFrame, recorded: DataFrame) -> DataFrame:
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(18,2)")
    both = due.join(recorded, "ref_id", "full").select(
        F.lit(kind).alias("kind"), "ref_id", money("due").alias("due"), money("recorded").alias("recorded")
    )
    return both.where("due <> recorded").withColumn("gap", (F.col("recorded") - F.col("due")).cast("decimal(18,2)"))


def settlement_audit(t: Tables) -> DataFrame:
    """Invoices whose donation, and orders whose awarded points, differ from what their paid invoices call for."""
    paid: Column = (F.col("payment_status") == PAID) & (F.col("total_amount") > 0)
    due = t.invoices.where(paid)
    donations = _differences(
        "donation",
        due.select(F.col("invoice_id").alias("ref_id"), donation_amount(F.col("total_amount")).alias("due")),
        t.donations.groupBy(F.col("invoice_id").alias("ref_id")).agg(F.sum("donation_amount").alias("recorded")),
    )
    of_orders = lambda df: df.where("order_id is not null").groupBy(F.col("order_id").alias("ref_id"))
    points = _differences(
        "points",
        of_orders(due).agg(F.sum(F.floor("total_amount")).alias("due")),
        of_orders(t.reward_points).agg(F.sum("points_earned").alias("recorded")),
    )
    return donations.unionByName(points)


def lot_trace(t: Tables, run: OrderRun) -> DataFrame:
    """For every lot, the pharmacies that received units from it through the accepted orders of `run`."""
    lines = run.accepted_lines.select("seq", "line_no", "medicine_id", "quantity")
    drawn = allocate(fefo_lots(t.medicine_batches), demand_intervals(lines)).where("batch_id is not null")
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("ts")))
    orders = run.accepted_orders.select("seq", "pharmacy_id", day.alias("day"))
    units = drawn.join(orders, "seq").groupBy("batch_id", "pharmacy_id").agg(
        F.sum("units").cast("bigint").alias("units"), F.countDistinct("seq").alias("orders"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )
    lots = t.medicine_batches.select("batch_id", "batch_number", "medicine_id")
    contacts = t.pharmacies.select(F.col("id").alias("pharmacy_id"), F.col("name").alias("pharmacy_name"), "phone", "email")
    return units.join(lots, "batch_id").join(contacts, "pharmacy_id", "left").select(
        "batch_id", "pharmacy_id", "batch_number", "medicine_id", "pharmacy_name", "phone", "email",
        "units", "orders", "first_day", "last_day",
    )


SALES_REPORT_SQL = """
WITH lines AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, m.company_id, i.order_id, i.quantity,
         i.quantity * COALESCE(i.unit_price, 0) AS value
  FROM order_items i JOIN purchase_orders o ON o.order_id = i.order_id AND o.order_date IS NOT NULL
  LEFT JOIN medicines m ON m.id = i.medicine_id),
levels AS (
  SELECT 'detail' AS level, month, company_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(value) AS revenue
  FROM lines GROUP BY month, company_id
  UNION ALL SELECT 'month', month, NULL, count(DISTINCT order_id), sum(quantity), sum(value) FROM lines GROUP BY month
  UNION ALL SELECT 'company', NULL, company_id, count(DISTINCT order_id), sum(quantity), sum(value) FROM lines GROUP BY company_id
  UNION ALL SELECT 'total', NULL, NULL, count(DISTINCT order_id), sum(quantity), sum(value) FROM lines)
SELECT level, month, l.company_id, c.name, orders, units, revenue
FROM levels l LEFT JOIN companies c ON c.company_id = l.company_id
"""

RESTOCK_PLAN_SQL = """
WITH demand AS (
  SELECT i.medicine_id, sum(i.quantity) AS demand
  FROM order_items i JOIN purchase_orders o USING (order_id)
  WHERE i.quantity > 0 AND o.order_date >= DATE '2026-07-01' - 90 AND o.order_date < DATE '2026-07-01'
  GROUP BY i.medicine_id),
short AS (
  SELECT d.medicine_id, demand, GREATEST(COALESCE(current_stock, 0), 0) AS stock
  FROM demand d LEFT JOIN inventory v ON v.medicine_id = d.medicine_id
  WHERE demand > GREATEST(COALESCE(current_stock, 0), 0)),
cheapest AS (
  SELECT medicine_id, supplier_id, CASE WHEN supply_price > 0 THEN supply_price END AS unit_cost
  FROM medicine_suppliers
  QUALIFY row_number() OVER (PARTITION BY medicine_id
    ORDER BY CASE WHEN supply_price > 0 THEN supply_price END NULLS LAST, supplier_id) = 1)
SELECT s.medicine_id, demand, stock, demand - stock, c.supplier_id, p.name, unit_cost, (demand - stock) * unit_cost
FROM short s LEFT JOIN cheapest c ON c.medicine_id = s.medicine_id LEFT JOIN suppliers p ON p.supplier_id = c.supplier_id
"""

SETTLEMENT_AUDIT_SQL = """
WITH paid AS (SELECT * FROM invoices WHERE payment_status = 'Paid' AND total_amount > 0),
sides AS (
  SELECT 'donation' AS kind, invoice_id AS ref_id, round(total_amount * 0.025, 2) AS due, 0 AS recorded FROM paid
  UNION ALL SELECT 'donation', invoice_id, 0, donation_amount FROM donations
  UNION ALL SELECT 'points', order_id, floor(total_amount), 0 FROM paid WHERE order_id IS NOT NULL
  UNION ALL SELECT 'points', order_id, 0, COALESCE(points_earned, 0) FROM reward_points WHERE order_id IS NOT NULL)
SELECT kind, ref_id, sum(due), sum(recorded), sum(recorded) - sum(due)
FROM sides GROUP BY kind, ref_id HAVING sum(due) <> sum(recorded)
"""
