"""Replay the request log: apply every request that changes tables, one after another in ``seq`` order.

Each request meets the tables as all earlier ones left them. Nothing is applied request by request, though. What
later kinds need to know of earlier ones is laid out along the log first:

1. Sign-ups and profile edits, which depend on nothing else, tell who exists since when.
2. Stock and catalog requests depend on their callers only. Each write of a stock row opens a new period for its
   medicine, whose stock only orders then take from.
3. Orders take from the period they fall in. They also redeem points, which payments earn, and payments may be for
   invoices of earlier orders. So orders are admitted with the points known so far, and again for as long as the
   payments that follow from them earn other points. Each pass settles at least one more request for good.

The stock card lists what each request did to the stock of a medicine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.operators import accounts, catalog_log, orders, payments
from rxflow.operators.prefix import number_rows, running_last, running_sum, seq_chunk
from rxflow.plans.checkpoints import cut_lineage
from rxflow.sources.tables import GIVEN, STATE_TABLES, Tables

REPLAYED_TABLES = STATE_TABLES + ("donations", "reward_points", "medicine_alerts")


@dataclass(frozen=True)
class Replay:
    tables: Tables  # all tables after the log
    added: dict[str, DataFrame]  # just the new rows of tables that only grow
    catalog: catalog_log.CatalogLog
    orders: orders.OrderRun
    payments: payments.PaymentRun


def settle_orders(t: Tables, log: catalog_log.CatalogLog) -> tuple[orders.OrderRun, DataFrame, payments.PaymentRun]:
    """Admit orders and settle payments, each with the effects of the other: the orders, numbered, and the payments."""
    stock = log.stock_writes().select("medicine_id", "seq", "stock")
    lots_gone = log.events.filter(catalog_log.dropped()).select("medicine_id", "seq")
    feed = orders.read_orders(t.api_requests)
    requests = payments.read_payments(t.api_requests)
    redeems = feed.requests.filter("points is not null").groupBy("user_id").agg(F.max("seq").alias("_last"))
    redeems = cut_lineage(t.spark, redeems)

    def credits(run: payments.PaymentRun) -> DataFrame:
        """Points earned in time for an order that redeems some; no others can change what is admitted."""
        earned = run.paid.join(redeems, "user_id").filter(F.col("seq") < F.col("_last"))
        return earned.select("user_id", "seq", F.col("points_awarded").alias("points"))

    known = credits(payments.settle_payments(t, refuse_donated=False, requests=requests))
    # Points don't change which stock an order takes from, so that is found once for all passes.
    per_medicine = orders.units_asked(t, feed, orders.LogEvents(stock, lots_gone, known))
    while True:
        run = orders.admit_orders(t, events=orders.LogEvents(stock, lots_gone, known), feed=feed, per_medicine=per_medicine)
        numbered = cut_lineage(t.spark, orders.number_orders(t, run))
        invoices = with_new_rows(t.invoices, orders.new_invoices(numbered))
        purchase_orders = with_new_rows(t.purchase_orders, orders.new_purchase_orders(numbered)).drop("created_seq")
        booked = t.replace(invoices=invoices, purchase_orders=purchase_orders)
        paid = payments.settle_payments(booked, refuse_donated=False, requests=requests)
        now = credits(paid)
        if not now.exceptAll(known).unionByName(known.exceptAll(now)).limit(1).count():
            return run, numbered, paid
        known = now


def with_new_rows(table: DataFrame, new: DataFrame) -> DataFrame:
    """``table`` and the rows that requests add to it, with the ``created_seq`` of these."""
    given = table.withColumn("created_seq", F.lit(GIVEN).cast("bigint"))
    return given.unionByName(new.withColumnRenamed("seq", "created_seq").select(*given.columns))


def taken_by_period(run: orders.OrderRun) -> DataFrame:
    """Units that accepted orders took from each medicine in each period of its stock."""
    sold = run.per_medicine.join(run.accepted_orders.select("seq"), "seq", "left_semi")
    return sold.groupBy("medicine_id", "stock_since").agg(F.sum("demand").alias("taken"))


def replay_request_log(t: Tables) -> Replay:
    """Apply the whole log of ``t`` to its tables. New keys are never those of rows that a request removed."""
    known = accounts.register_in_log_order(t)[1]
    known = known.replace(**{name: cut_lineage(t.spark, known[name]) for name in ("users", "pharmacies")})
    log = catalog_log.follow_catalog(known)
    run, numbered, paid = settle_orders(known, log)

    after = catalog_log.apply_catalog(t, log)
    stock = catalog_log.final_stock(t, log)
    taken = taken_by_period(run).join(stock.select("medicine_id", "stock_since"), ["medicine_id", "stock_since"], "left_semi")
    lots = orders.draw_lots(after.medicine_batches, run.accepted_lines.select("seq", "line_no", "medicine_id", "quantity"))
    numbered_lines = number_rows(t.order_items, orders.new_order_lines(run, numbered), "order_item_id", ["seq", "line_no"])
    lines = numbered_lines.join(log.drops(), "medicine_id", "left").filter("dropped_at is null or dropped_at < seq")
    invoices = with_new_rows(t.invoices, orders.new_invoices(numbered))
    entries = orders.redeemed_points(numbered).unionByName(payments.earned_points(paid.paid))
    points = entries.groupBy("user_id").agg(F.sum(F.col("points_earned") - F.col("points_redeemed")).alias("points"))
    people = accounts.update_profiles(known)[1]
    added = {
        "purchase_orders": orders.new_purchase_orders(numbered),
        "donations": number_rows(t.donations, payments.new_donations(paid.paid), "donation_id", ["seq"]),
        "reward_points": number_rows(t.reward_points, entries, "reward_point_id", ["seq"]),
    }
    added = {name: rows.select(*t[name].columns) for name, rows in added.items()}
    return Replay(
        after.replace(
            users=payments.change_points(people.users, points).select(*t.users.columns),
            pharmacies=people.pharmacies.select(*t.pharmacies.columns),
            inventory=orders.take_stock(after.inventory, taken.select("medicine_id", "taken")),
            medicine_batches=lots,
            order_items=after.order_items.unionByName(lines.select(*t.order_items.columns)),
            invoices=payments.set_statuses(invoices, paid.outcomes).select(*t.invoices.columns),
            **{name: t[name].unionByName(rows) for name, rows in added.items()},
        ),
        added, log, run, paid,
    )


def stock_card(t: Tables, done: Replay) -> DataFrame:
    """Every movement of a medicine's stock: set and removed rows, and units sold, with the stock before and after."""
    given = t.inventory.select("medicine_id", F.col("current_stock").alias("_given"))
    writes = done.catalog.stock_writes().withColumn("level", F.struct("seq", F.col("stock.current_stock").alias("stock")))
    before = running_last(writes, ["medicine_id"], "seq", seq_chunk("seq"), {"last": "level"}, earlier=True)
    before = before.withColumn("stock_since", F.coalesce("last.seq", F.lit(GIVEN)))
    taken = taken_by_period(done.orders)
    opening = F.when(F.col("last").isNull(), F.col("_given")).otherwise(F.col("last.stock"))
    written = before.join(given, "medicine_id", "left").join(taken, ["medicine_id", "stock_since"], "left").select(
        "medicine_id", "seq", "request_id", F.when(F.col("stock").isNull(), "removed").otherwise("set").alias("movement"),
        (opening - F.coalesce("taken", F.lit(0))).cast("int").alias("stock_before"), F.col("level.stock").alias("stock_after"),
    )

    run = done.orders
    sold = run.per_medicine.join(run.accepted_orders.select("seq", "request_id"), "seq")
    sold = running_sum(sold, ["medicine_id", "stock_since"], ["seq"], seq_chunk("seq"), {"earlier": "demand"})
    periods = writes.select("medicine_id", F.col("seq").alias("stock_since"), F.col("level.stock").alias("opening")).unionByName(
        given.select("medicine_id", F.lit(GIVEN).cast("bigint").alias("stock_since"), F.col("_given").alias("opening"))
    )
    left = F.col("opening") - F.col("earlier")
    sales = sold.join(periods, ["medicine_id", "stock_since"]).select(
        "medicine_id", "seq", "request_id", F.lit("sold").alias("movement"),
        left.cast("int").alias("stock_before"), (left - F.col("demand")).cast("int").alias("stock_after"),
    )
    return written.unionByName(sales)


def row_counts(t: Tables, names: tuple[str, ...] = REPLAYED_TABLES) -> DataFrame:
    parts = [
        t[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)
