"""Order placement: admit order requests in sequence and book their effects.

An order is all-or-nothing. Its checks, in the order the application makes
them: known caller, at least one line, no negative quantity, a total, enough
loyalty points (only when points are redeemed), every medicine in inventory,
enough stock per medicine (summed over the order's lines), known pharmacy
and supplier, and enough units left in the medicine's lots. Points, stock
and lot units are consumed by accepted orders, so those checks depend on the
orders before; they are decided exactly by ``rxflow.plans.admission``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.functions.columns import stock_band
from rxflow.operators.allocation import allocate, demand_intervals, fefo_lots
from rxflow.operators.feeds import explode_lines, order_requests
from rxflow.operators.payments import change_points
from rxflow.operators.prefix import append_with_ids, consecutive_ids, next_id_base, running_last, seq_chunk
from rxflow.plans.admission import accepted_before, admit
from rxflow.plans.checkpoints import cut_lineage
from rxflow.sources.tables import GIVEN, Tables, created_seq

POINTS, STOCK, LOTS = "points", "stock", "lots"

# Stands for the medicine of a line that names none; such a line never has this id itself.
NO_MEDICINE = 0


@dataclass(frozen=True)
class OrderFeed:
    """Parsed order requests, each once."""

    requests: DataFrame  # request_id, seq, ts, user_id, pharmacy_id, supplier_id, total_amount, points, n_items
    lines: DataFrame  # request_id, seq, user_id, line_no, medicine_id, quantity, unit_price


@dataclass(frozen=True)
class OrderRun:
    """Outcome of admitting a batch of order requests."""

    outcomes: DataFrame  # request_id, seq, user_id, outcome, net_total, invoice_status
    accepted_orders: DataFrame  # accepted order requests with net totals
    accepted_lines: DataFrame  # their lines
    per_medicine: DataFrame  # units per order and medicine, and since when its stock counts


def _truthy_id(c: str):
    return F.when(F.col(c) != 0, F.col(c))


@dataclass(frozen=True)
class LogEvents:
    """What other requests of the log change between the orders, each with the ``seq`` it takes effect at."""

    stock: DataFrame  # medicine_id, seq, stock: writes of a stock row, with a null ``stock`` struct where it goes
    lots_gone: DataFrame  # medicine_id, seq: all lots of the medicine are removed
    credits: DataFrame  # user_id, seq, points earned


def _resource(key: str, since: Column | None = None) -> Column:
    """A medicine or user, from the request that last reset it on; each period is a resource of its own."""
    return F.struct(F.col(key).alias("id"), (F.lit(GIVEN) if since is None else since).cast("bigint").alias("since"))


def stock_periods(
    per_medicine: DataFrame, inventory: DataFrame, medicine_batches: DataFrame, events: LogEvents | None
) -> DataFrame:
    """``per_medicine`` (seq, medicine_id and others) with ``stocked``, and since when its stock and lots count.

    ``stock`` and ``lots`` are the units there were at that time.
    """
    units = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    given = inventory.groupBy("medicine_id").agg(F.struct(F.lit(True).alias("stocked"), units("current_stock").alias("stock")).alias("_given"))
    in_lots = medicine_batches.filter(F.col("quantity") > 0).groupBy("medicine_id").agg(units("quantity").alias("_in_lots"))
    rows = per_medicine
    if events is None:
        rows = rows.withColumns({"_written": F.lit(None).cast("struct<seq: bigint, stocked: boolean, stock: bigint>"), "_lots": F.lit(None).cast("bigint")})
    else:
        stock = F.coalesce("stock.current_stock", F.lit(0)).cast("bigint")
        written = F.struct("seq", F.col("stock").isNotNull().alias("stocked"), stock.alias("stock"))
        marks = events.stock.select("medicine_id", "seq", written.alias("_write")).unionByName(
            events.lots_gone.select("medicine_id", "seq", F.col("seq").alias("_gone")), allowMissingColumns=True
        )
        rows = rows.withColumn("_order", F.lit(True)).unionByName(marks, allowMissingColumns=True)
        rows = running_last(rows, ["medicine_id"], "seq", seq_chunk("seq"), {"_written": "_write", "_lots": "_gone"}).filter("_order")
    named = F.col("medicine_id") != NO_MEDICINE
    return rows.join(given, "medicine_id", "left").join(in_lots, "medicine_id", "left").select(
        *per_medicine.columns,
        (named & F.coalesce("_written.stocked", "_given.stocked", F.lit(False))).alias("stocked"),
        F.coalesce("_written.seq", F.lit(GIVEN)).cast("bigint").alias("stock_since"),
        F.coalesce("_lots", F.lit(GIVEN)).cast("bigint").alias("lots_since"),
        F.coalesce("_written.stock", "_given.stock", F.lit(0)).alias("stock"),
        F.when(F.col("_lots").isNull(), F.coalesce("_in_lots", F.lit(0))).otherwise(0).cast("bigint").alias("lots"),
    )


def read_orders(api_requests: DataFrame) -> OrderFeed:
    """The order requests and their lines, stored, as both are read many times but request bodies are parsed once."""
    spark = api_requests.sparkSession
    requests = cut_lineage(
        spark,
        order_requests(api_requests).withColumns(
            {
                "pharmacy_id": _truthy_id("pharmacy_id"),
                "supplier_id": _truthy_id("supplier_id"),
                "points": F.when(F.col("redeemed_points") > 0, F.col("redeemed_points")),
                "n_items": F.coalesce(F.size("items"), F.lit(0)),
            }
        ),
    )
    lines = explode_lines(requests.filter(F.col("n_items") > 0).select("request_id", "seq", "user_id", "items"))
    columns = ("request_id", "seq", "user_id", "line_no", "medicine_id", "quantity", "unit_price")
    return OrderFeed(requests.drop("items"), cut_lineage(spark, lines.select(*columns)))


def units_asked(t: Tables, feed: OrderFeed, events: LogEvents | None = None) -> DataFrame:
    """Units per order and medicine with the stock and lots they are taken from, stored; see ``stock_periods``."""
    negative = F.max((F.coalesce("quantity", F.lit(-1)) < 0).cast("int")).alias("negative")
    medicine = F.coalesce("medicine_id", F.lit(NO_MEDICINE)).alias("medicine_id")
    asked = feed.lines.groupBy("seq", medicine).agg(F.sum("quantity").cast("bigint").alias("demand"), negative)
    return cut_lineage(t.spark, stock_periods(asked, t.inventory, t.medicine_batches, events))


def admit_orders(
    t: Tables,
    api_requests: DataFrame | None = None,
    events: LogEvents | None = None,
    feed: OrderFeed | None = None,
    per_medicine: DataFrame | None = None,
) -> OrderRun:
    """Decide every order request as serial, all-or-nothing application would.

    With ``events`` each order is checked against what the log's other requests have made of stock, lots and
    points by then. Users and pharmacies may have a ``created_seq``, the request that creates them. ``feed`` and
    ``per_medicine`` hold the order requests and their ``units_asked`` where they have been read before.
    """
    spark = t.spark
    feed = feed or read_orders(t.api_requests if api_requests is None else api_requests)
    if per_medicine is None:
        per_medicine = units_asked(t, feed, events)
    line_flags = per_medicine.groupBy("seq").agg(
        F.max("negative").alias("negative"),
        F.max(~F.col("stocked")).alias("unstocked"),
        F.max(F.col("demand") > F.col("stock")).alias("over_stock"),
        F.max(F.col("demand") > F.col("lots")).alias("over_lots"),
    )
    balance = F.coalesce("reward_points", F.lit(0)).cast("bigint").alias("balance")
    users = t.users.select("user_id", created_seq(t.users).alias("_user_since"), balance)
    earned = F.lit(0)
    if events is not None:
        users = users.join(events.credits.filter("points > 0").groupBy("user_id").agg(F.sum("points").alias("earned")), "user_id", "left")
        earned = F.coalesce("earned", F.lit(0))
    pharmacies = t.pharmacies.select(F.col("id").alias("pharmacy_id"), created_seq(t.pharmacies).alias("_pharmacy_since"))
    suppliers = t.suppliers.select("supplier_id", F.lit(True).alias("known_supplier"))
    known_user = F.coalesce(F.col("_user_since") < F.col("seq"), F.lit(False))
    known_pharmacy = F.coalesce(F.col("_pharmacy_since") < F.col("seq"), F.lit(False))
    pre = (
        F.when(~known_user, "unknown_user")
        .when(F.col("n_items") == 0, "empty_order")
        .when(F.col("negative") == 1, "invalid_quantity")
        .when(F.col("total_amount").isNull(), "missing_total")
    )
    flagged = (
        feed.requests.join(users, "user_id", "left")
        .join(pharmacies, "pharmacy_id", "left")
        .join(suppliers, "supplier_id", "left")
        .join(line_flags, "seq", "left")
        .select(
            "request_id", "seq", "ts", "user_id", "pharmacy_id", "supplier_id", "total_amount", "points", "balance",
            "unstocked", "over_stock", "over_lots",
            pre.alias("pre"),
            F.coalesce(F.col("points") > F.col("balance") + earned, F.lit(False)).alias("over_points"),
            (F.col("pharmacy_id").isNotNull() & ~known_pharmacy).alias("no_pharmacy"),
            (F.col("supplier_id").isNotNull() & F.col("known_supplier").isNull()).alias("no_supplier"),
        )
    )
    flagged = cut_lineage(spark, flagged)

    # An order that asks for more than there ever was fails whatever came before it, so it takes no part in the
    # admission. What earlier orders took from points and stock still decides the reason, unless one that comes
    # first is known.
    checked = flagged.filter(F.col("pre").isNull() & ~F.col("over_points"))
    candidate = ~(F.col("unstocked") | F.col("over_stock") | F.col("no_pharmacy") | F.col("no_supplier") | F.col("over_lots"))
    checked = checked.withColumn("candidate", candidate)
    open_stock = checked.filter(~F.col("unstocked") & ~F.col("over_stock")).select("seq", "candidate")
    needed = per_medicine.join(open_stock, "seq")
    kinds = F.array(
        F.struct(F.lit(STOCK).alias("rtype"), _resource("medicine_id", F.col("stock_since")).alias("rid"), F.col("stock").alias("capacity")),
        F.struct(F.lit(LOTS).alias("rtype"), _resource("medicine_id", F.col("lots_since")).alias("rid"), F.col("lots").alias("capacity")),
    )
    of_medicines = needed.select("seq", "demand", "candidate", F.inline(kinds)).filter((F.col("rtype") == STOCK) | F.col("candidate"))
    of_users = checked.filter(F.col("points").isNotNull()).select(
        "seq", F.col("points").alias("demand"), "candidate", F.lit(POINTS).alias("rtype"), _resource("user_id").alias("rid"),
        F.col("balance").alias("capacity"),
    )
    moves = cut_lineage(spark, of_medicines.unionByName(of_users))
    supplies = None
    if events is not None:
        supplies = events.credits.select(
            "seq", F.lit(POINTS).alias("rtype"), _resource("user_id").alias("rid"), (-F.col("points")).cast("bigint").alias("demand")
        )
    wanted = moves.filter("candidate")
    capacities = wanted.groupBy("rtype", "rid").agg(F.max("capacity").alias("capacity"))
    decisions = admit(
        spark, checked.filter("candidate").select("seq"), wanted.select("seq", "rtype", "rid", "demand"), capacities, supplies=supplies
    )

    # Reasons: replay the checks of points and stock against the units used by earlier accepted orders. An order that
    # passes both and isn't accepted lacks units in lots.
    decisions = cut_lineage(spark, decisions)
    reasons = moves.filter(F.col("rtype") != LOTS).drop("candidate")
    taken = decisions
    if supplies is not None:
        redeemed = reasons.filter(F.col("rtype") == POINTS).select("rtype", "rid", "capacity").distinct()
        reasons = reasons.unionByName(supplies.join(redeemed, ["rtype", "rid"]))
        taken = decisions.unionByName(supplies.select("seq", F.lit(True).alias("accepted")))
    over = F.col("used") + F.col("demand") > F.col("capacity")
    fails = accepted_before(reasons, taken).filter(over).groupBy("seq").agg(
        *[F.max(F.col("rtype") == r).alias(f"{r}_fail") for r in (POINTS, STOCK)]
    )
    outcome = F.coalesce(
        F.col("pre"),
        F.when(F.col("over_points") | F.col("points_fail"), "insufficient_points")
        .when(F.col("unstocked"), "not_in_inventory")
        .when(F.col("over_stock") | F.col("stock_fail"), "insufficient_stock")
        .when(F.col("no_pharmacy"), "unknown_pharmacy")
        .when(F.col("no_supplier"), "unknown_supplier")
        .when(F.col("accepted"), "accepted")
        .otherwise("insufficient_batch_stock"),
    )
    net = F.greatest(
        F.lit(0).cast("decimal(10,2)"), F.col("total_amount") - F.coalesce(F.col("points"), F.lit(0))
    ).cast("decimal(10,2)")
    decided = flagged.join(fails, "seq", "left").join(decisions, "seq", "left").withColumn("outcome", outcome)
    decided = decided.withColumn("net_total", F.when(F.col("outcome") == "accepted", net))
    decided = decided.withColumn(
        "invoice_status",
        F.when(F.col("net_total") == 0, "Paid").when(F.col("net_total").isNotNull(), "Pending"),
    )
    columns = ("request_id", "seq", "ts", "user_id", "pharmacy_id", "supplier_id", "points", "outcome", "net_total", "invoice_status")
    decided = cut_lineage(spark, decided.select(*columns))
    outcomes = decided.select("request_id", "seq", "user_id", "outcome", "net_total", "invoice_status")
    accepted_orders = decided.filter(F.col("outcome") == "accepted").drop("outcome")
    accepted_lines = cut_lineage(spark, feed.lines.join(accepted_orders.select("seq", "ts"), "seq", "inner"))
    return OrderRun(outcomes, accepted_orders, accepted_lines, per_medicine)


def number_orders(t: Tables, run: OrderRun) -> DataFrame:
    """Accepted orders with their date and the fresh consecutive ids of their order and invoice, in seq order."""
    base = next_id_base(t.purchase_orders, "order_id").crossJoin(next_id_base(t.invoices, "invoice_id").withColumnRenamed("_base", "_invoice_base"))
    numbered = consecutive_ids(run.accepted_orders.crossJoin(F.broadcast(base)), "order_id", ["seq"], F.col("_base"))
    # The request's UTC calendar day, whatever the session time zone.
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("ts")))
    invoice_id = F.col("order_id") - F.col("_base") + F.col("_invoice_base")
    return numbered.withColumns({"order_date": day, "invoice_id": invoice_id}).drop("_base", "_invoice_base")


def new_purchase_orders(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        "seq", "order_id", "user_id", "pharmacy_id", "supplier_id", "order_date", F.col("net_total").alias("total_amount")
    )


def new_invoices(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        "seq", "invoice_id", "order_id", F.col("order_date").alias("invoice_date"),
        F.col("net_total").alias("total_amount"), F.col("invoice_status").alias("payment_status"),
    )


def new_order_lines(run: OrderRun, numbered: DataFrame) -> DataFrame:
    return run.accepted_lines.join(numbered.select("seq", "order_id"), "seq").select(
        "seq", "line_no", "order_id", "medicine_id", "quantity", "unit_price"
    )


def redeemed_points(numbered: DataFrame) -> DataFrame:
    """Ledger entries of the orders that redeem points."""
    return numbered.filter(F.col("points").isNotNull()).select(
        "seq", "user_id", "order_id", F.lit(0).cast("bigint").alias("points_earned"),
        F.col("points").cast("bigint").alias("points_redeemed"), F.col("ts").alias("transaction_date"),
    )


def draw_lots(medicine_batches: DataFrame, lines: DataFrame) -> DataFrame:
    """The lots after ``lines`` (seq, line_no, medicine_id, quantity) have drawn on them."""
    drawn = allocate(fefo_lots(medicine_batches), demand_intervals(lines)).filter(F.col("batch_id").isNotNull())
    per_lot = drawn.groupBy("batch_id").agg(F.sum("units").alias("drawn"))
    left = (F.col("quantity") - F.coalesce(F.col("drawn"), F.lit(0))).cast("int").alias("quantity")
    return medicine_batches.join(per_lot, "batch_id", "left").select(
        *[left if c == "quantity" else F.col(c) for c in medicine_batches.columns]
    )


def take_stock(inventory: DataFrame, taken: DataFrame) -> DataFrame:
    """The stock rows less the units in ``taken`` (medicine_id, taken); untouched rows stay as they are."""
    touched = F.col("taken").isNotNull()
    left = F.col("current_stock") - F.col("taken")
    changed = {
        "current_stock": F.when(touched, left).otherwise(F.col("current_stock")).cast("int"),
        "status": F.when(touched, stock_band(left)).otherwise(F.col("status")),
        "total_quantity": F.when(touched, F.col("total_quantity") - F.col("taken")).otherwise(F.col("total_quantity")).cast("int"),
    }
    return inventory.join(taken, "medicine_id", "left").select(*[changed.get(c, F.col(c)).alias(c) for c in inventory.columns])


def book_orders(t: Tables, run: OrderRun, new_rows: dict[str, DataFrame] | None = None) -> Tables:
    """Apply accepted orders: new orders, lines and invoices with fresh consecutive ids,
    stock and lot units taken (lots first-expiry-first-out), points debited with a ledger row.

    When ``new_rows`` is given it receives, per table that only grows, just the
    rows appended (``purchase_orders``, ``order_items``, ``invoices``,
    ``reward_points``), so callers can store them without rewriting the table.
    """
    # Every table below takes rows or sums from the numbered orders.
    numbered = cut_lineage(t.spark, number_orders(t, run))
    added = {"purchase_orders": new_purchase_orders(numbered), "invoices": new_invoices(numbered)}
    order_items, added["order_items"] = append_with_ids(
        t.order_items, new_order_lines(run, numbered), "order_item_id", ["seq", "line_no"]
    )
    ledger, added["reward_points"] = append_with_ids(t.reward_points, redeemed_points(numbered), "reward_point_id", ["seq"])
    taken = run.accepted_lines.groupBy("medicine_id").agg(F.sum("quantity").alias("taken"))
    batches = draw_lots(t.medicine_batches, run.accepted_lines.select("seq", "line_no", "medicine_id", "quantity"))
    debit = numbered.filter(F.col("points").isNotNull()).groupBy("user_id").agg((-F.sum("points")).alias("points"))
    grown = {name: t[name].unionByName(added[name].select(*t[name].columns)) for name in ("purchase_orders", "invoices")}
    if new_rows is not None:
        new_rows |= {name: rows.select(*t[name].columns) for name, rows in added.items()}
    return t.replace(
        **grown, order_items=order_items, inventory=take_stock(t.inventory, taken), medicine_batches=batches,
        reward_points=ledger, users=change_points(t.users, debit),
    )


def place_orders(t: Tables, api_requests: DataFrame | None = None) -> tuple[DataFrame, Tables]:
    """Admit and book order requests; returns (outcome per request, new tables)."""
    run = admit_orders(t, api_requests)
    return run.outcomes, book_orders(t, run)
