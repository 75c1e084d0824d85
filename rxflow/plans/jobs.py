"""One job per report or change: each takes a Spark session and the folder holding the
tables, and returns the result as a DataFrame. Reports run when the result is read. Jobs
that change tables decide and store the changes when called: as one new version under
``root`` (by default a new folder in the session's checkpoint folder), which
``rxflow.sources.snapshots.SnapshotStore`` reads back; the given tables stay as they are.

These are the entry points a scheduler calls; the logic lives in
``rxflow.operators`` and ``rxflow.plans``. Date-dependent reports take
``as_of``, the reporting time; it defaults to the start of the quarter that
the current request log covers.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.operators import (
    accounts,
    allocation,
    analysis,
    catalog,
    catalog_log,
    effects,
    feeds,
    inventory,
    offers,
    orders,
    payments,
    quality,
    reports,
    stock,
)
from rxflow.sources import requests
from rxflow.sources.snapshots import SnapshotStore
from rxflow.sources.tables import Tables, load_tables

# Reporting time used when none is given: the start of the request log's quarter.
DEFAULT_AS_OF = datetime(2026, 7, 1, 0, 0, 0)


def _store_changes(
    spark: SparkSession,
    folder: str,
    root: str | None,
    what: str,
    changed: dict[str, DataFrame],
    added: dict[str, DataFrame] | None = None,
) -> Tables:
    """Write changed tables and added rows together as one new version, and return the tables as they are now.

    ``added`` then holds the rows as stored, so that reading them does not compute them again.
    """
    store = SnapshotStore(spark, root or _scratch(spark, what), folder)
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{what}"
    store.commit(version, changed, added)
    if added is not None:
        added.update({name: store.appended(version, name) for name in added})
    return store.tables()


def medicine_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog medicine with its maker's name and stocked total quantity, by name."""
    return catalog.medicine_catalog(load_tables(spark, folder))


def medicines_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog medicines each supplier is linked to through supply-price links."""
    return catalog.medicines_by_supplier(load_tables(spark, folder))


def medicine_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every medicine lookup in the request log answered from the catalog, or not found."""
    return catalog.medicine_details(load_tables(spark, folder))


def inventory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows in stock or carrying a status, with supplier name and catalog price."""
    return catalog.inventory_report(load_tables(spark, folder))


def directory(spark: SparkSession, folder: str) -> DataFrame:
    """Manufacturers, suppliers and pharmacies, each sorted by name."""
    return catalog.directory(load_tables(spark, folder))


def special_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Stock-driven discounts: the scarcer a stocked catalog medicine, the larger its discount."""
    return offers.special_offers(load_tables(spark, folder))


def special_offer_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Offer cards: savings, minimum order quantity and best-value flag per offer."""
    t = load_tables(spark, folder)
    return offers.special_offer_terms(offers.special_offers(t, ordered=False))


def classify_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock band of every inventory row and whether its stored status disagrees."""
    return stock.classify_stock(load_tables(spark, folder))


def low_batch_alerts(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Raise and store one alert per lot filled below 40% of its capacity."""
    t = load_tables(spark, folder)
    alerts = stock.low_batch_alerts(t, as_of)
    _store_changes(spark, folder, root, "alerts", {}, {"medicine_alerts": stock.number_alerts(t.medicine_alerts, alerts)})
    return alerts


def stock_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard stock counters: critical items, low items, medicines in stock."""
    return stock.stock_kpis(load_tables(spark, folder))


def top_stock_alerts(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The five most urgent stock alerts: critical before low, least stock first."""
    return stock.top_stock_alerts(load_tables(spark, folder), as_of)


def next_expiring_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per medicine, the lot first-expiry-first-out picking draws from next."""
    return stock.next_expiring_batch(load_tables(spark, folder))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase order with pharmacy, supplier and invoice, for all users."""
    return reports.order_history(load_tables(spark, folder))


def orders_with_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order history rows with each order's lines nested inside."""
    return reports.orders_with_items(load_tables(spark, folder))


def invoice_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice whose order exists, with order date, owner and pharmacy name."""
    return reports.invoice_history(load_tables(spark, folder))


def invoice_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice lookup in the log, shown only to the owner of the invoice's order."""
    return reports.invoice_details(load_tables(spark, folder))


def pending_orders(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per user, orders of the last 30 days without a paid invoice."""
    return reports.pending_orders(load_tables(spark, folder), as_of)


def order_stats(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per user: total orders, orders in the trailing month, medicines carried."""
    return reports.order_stats(load_tables(spark, folder), as_of)


def user_profiles(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per user: account with points, the pharmacy sharing its e-mail, order statistics."""
    return reports.user_profiles(load_tables(spark, folder), as_of)


def dashboard_summary(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One dashboard row per user: stock counters, pending orders, top alerts, points."""
    return reports.dashboard_summary(load_tables(spark, folder), as_of)


def loyalty_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Stored loyalty points balance of every user (missing read as zero)."""
    return reports.loyalty_balances(load_tables(spark, folder))


def export_order_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write each purchase order with its lines as one line of JSON under ``target``; returns the documents."""
    target = target or _scratch(spark, "order-documents")
    documents = reports.order_documents(load_tables(spark, folder))
    reports.write_order_documents(documents, target)
    return documents


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of all twelve tables."""
    return reports.table_row_counts(load_tables(spark, folder))


def load_tables_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Strict typed read of all twelve tables, profiled per column."""
    return quality.table_profile(load_tables(spark, folder, strict=True))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking keys, username uniqueness, not-null rules or length limits."""
    return quality.constraint_violations(load_tables(spark, folder))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose non-null foreign key has no parent row."""
    return quality.orphan_rows(load_tables(spark, folder))


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Kind, path id and body verdict of every distinct request in the log."""
    return requests.parse_requests(load_tables(spark, folder).api_requests)


def normalize_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order requests flattened to typed lines, with bad lines and empty orders flagged."""
    return feeds.normalize_order_lines(load_tables(spark, folder).api_requests)


def clean_inventory_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory upserts and edits parsed into typed stock rows with reject reasons."""
    out = feeds.clean_inventory_feed(load_tables(spark, folder).api_requests)
    return out.select(*feeds.CLEAN_INVENTORY_COLUMNS)


def clean_profile_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Profile edits with trimmed contact fields and validated dates."""
    return feeds.clean_profile_feed(load_tables(spark, folder).api_requests).drop("seq")


def validate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-up requests checked for required fields and a well-formed e-mail."""
    return accounts.validate_registrations(load_tables(spark, folder).api_requests)


def registration_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups whose username or e-mail is taken by an account or a pharmacy."""
    t = load_tables(spark, folder)
    return accounts.registration_conflicts(t.api_requests, t.users, t.pharmacies)


def resolve_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every log-in identifier resolved to an account by e-mail or username."""
    t = load_tables(spark, folder)
    return accounts.resolve_accounts(t.api_requests, t.users)


def attach_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every request with its caller's account and an access verdict."""
    t = load_tables(spark, folder)
    return accounts.attach_users(t.api_requests, t.users)


def check_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run stock check of every order request, naming the first failing line."""
    t = load_tables(spark, folder)
    return allocation.check_stock(t.api_requests, t.inventory)


def allocate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """First-expiry-first-out allocation of every usable order line to lots."""
    t = load_tables(spark, folder)
    return allocation.allocate_batches(t.api_requests, t.medicine_batches)


def _book_orders(spark: SparkSession, folder: str, root: str | None):
    t = load_tables(spark, folder)
    run = orders.admit_orders(t)
    added: dict[str, DataFrame] = {}
    booked = orders.book_orders(t, run, added)
    changed = {n: booked[n] for n in ("inventory", "medicine_batches", "users")}
    return t, run, added, _store_changes(spark, folder, root, "orders", changed, added)


def place_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Admit and book all order requests; returns the outcome of each."""
    return _book_orders(spark, folder, root)[1].outcomes


def order_effects(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Book all order requests and list every row that this adds or changes."""
    before, _, added, after = _book_orders(spark, folder, root)
    return effects.order_effects(before, after, added)


def lot_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Recall list: the pharmacies that received units of each lot through the log's accepted orders."""
    t = load_tables(spark, folder)
    return analysis.lot_trace(t, orders.admit_orders(t))


def _book_payments(spark: SparkSession, folder: str, root: str | None):
    t = load_tables(spark, folder)
    run = payments.settle_payments(t, refuse_donated=False)
    added: dict[str, DataFrame] = {}
    booked = payments.book_payments(t, run, added)
    changed = {n: booked[n] for n in ("invoices", "users")}
    return t, run, added, _store_changes(spark, folder, root, "payments", changed, added)


def apply_payments(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Settle and book all payment requests; returns the outcome of each."""
    return _book_payments(spark, folder, root)[1].outcomes


def payment_effects(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Book all payment requests and list every row that this adds or changes."""
    before, _, added, after = _book_payments(spark, folder, root)
    return effects.payment_effects(before, after, added)


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales by manufacturer, with subtotals."""
    return analysis.sales_report(load_tables(spark, folder))


def restock_plan(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Buying list: medicines whose stock does not cover recent demand."""
    return analysis.restock_plan(load_tables(spark, folder), as_of)


def expiry_risk(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Lots that will expire unsold at the recent rate of sale."""
    return analysis.expiry_risk(load_tables(spark, folder), as_of)


def settlement_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Donations and awarded points that differ from what paid invoices call for."""
    return analysis.settlement_audit(load_tables(spark, folder))


def donation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Donations created by settling every payment request in the log."""
    run = payments.settle_payments(load_tables(spark, folder), refuse_donated=False)
    return payments.donation_stats(run.paid)


def assign_medicine_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New medicine ids for inventory upserts that carry none, in seq order."""
    t = load_tables(spark, folder)
    rows = inventory.readable_upserts(t.api_requests)
    return inventory.assign_medicine_ids(rows, t.inventory, t.medicines).select(
        "request_id", "seq", "medicine_id", "assigned"
    )


STOCK_TABLES = ("inventory", "medicines", "medicine_suppliers")


def upsert_inventory(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge admin stock submissions, with catalog stubs and supplier prices; returns the inventory afterwards."""
    change = inventory.upsert_inventory(load_tables(spark, folder))
    changed = change.tables.select(STOCK_TABLES) | {"rejected_requests": change.quarantine}
    return _store_changes(spark, folder, root, "stock-upserts", changed).inventory


def backfill_medicines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog stubs for medicines that stock submissions name but the catalog lacks."""
    t = load_tables(spark, folder)
    change = inventory.upsert_inventory(t)
    stubs = inventory.backfill_medicines(change.applied, t.medicines, t.companies)
    return stubs.select("id", "name", "description", "company_id", "price", "production_date", "expiry_date")


def upsert_supplier_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier price links after merging inventory submissions (last price wins)."""
    t = load_tables(spark, folder)
    submissions = inventory.admin_submissions(t)
    upserts = inventory.upsert_inventory(t, submissions=submissions).applied
    updates = inventory.update_inventory(t, submissions=submissions).applied
    links = upserts.select("medicine_id", "supplier_id", "seq", "price").unionByName(
        updates.select("medicine_id", "supplier_id", "seq", "price")
    ).filter(F.col("supplier_id").isNotNull())
    return inventory.upsert_supplier_prices(links, t.medicine_suppliers)


def update_inventory(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply admin edits to existing stock rows, with new prices and links; returns the inventory afterwards."""
    change = inventory.update_inventory(load_tables(spark, folder))
    changed = change.tables.select(STOCK_TABLES) | {"rejected_requests": change.quarantine}
    return _store_changes(spark, folder, root, "stock-edits", changed).inventory


def delete_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory without the rows named by admin delete requests."""
    return inventory.delete_inventory(load_tables(spark, folder))


def add_medicines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Add the catalog medicines that requests ask for; returns each outcome: added, or why not."""
    outcomes, changed = inventory.add_medicines(load_tables(spark, folder))
    _store_changes(spark, folder, root, "catalog-adds", changed.select(["medicines"]))
    return outcomes


def delete_medicines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Delete catalog medicines with all that refers to them; returns each outcome."""
    outcomes, changed = inventory.delete_medicines(load_tables(spark, folder))
    _store_changes(spark, folder, root, "catalog-deletes", changed.select(CATALOG_TABLES))
    return outcomes


CATALOG_TABLES = STOCK_TABLES + ("order_items", "medicine_batches", "medicine_alerts")


def catalog_effects(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply all stock and catalog requests in sequence and list every row that this adds, changes or removes."""
    before = load_tables(spark, folder)
    log = catalog_log.follow_catalog(before)
    changed = catalog_log.apply_catalog(before, log).select(CATALOG_TABLES) | {"rejected_requests": log.rejected}
    after = _store_changes(spark, folder, root, "catalog", changed)
    return effects.catalog_effects(before, after, log.drops())


def register_accounts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply all sign-ups in sequence; returns each outcome."""
    outcomes, changed = accounts.register_accounts(load_tables(spark, folder))
    _store_changes(spark, folder, root, "sign-ups", changed.select(["users", "pharmacies"]))
    return outcomes


def update_profiles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply all profile edits in sequence; returns each outcome, with the account after it."""
    outcomes, changed = accounts.update_profiles(load_tables(spark, folder))
    _store_changes(spark, folder, root, "profiles", changed.select(["users", "pharmacies"]))
    return outcomes


def _lasting(spark: SparkSession, folder: str, what: str) -> str:
    """A folder for what later calls over the same tables go on with, in later sessions too."""
    import hashlib

    from rxflow.plans.checkpoints import checkpoint_dir

    shared = checkpoint_dir(spark)
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared
    return f"{shared.rstrip('/')}/{what}-{hashlib.sha1(folder.encode()).hexdigest()[:12]}"


def write_snapshot(spark: SparkSession, folder: str, version: str | None = None, root: str | None = None) -> DataFrame:
    """Write the eleven state tables as one complete new version; returns per-table row counts.

    Naming a ``version`` that is complete writes nothing.
    """
    from rxflow.sources.snapshots import write_snapshot as write
    from rxflow.sources.tables import STATE_TABLES

    version = version or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    return write(load_tables(spark, folder), root or _lasting(spark, folder, "snapshots"), version, STATE_TABLES)


def _scratch(spark: SparkSession, what: str) -> str:
    import uuid

    from rxflow.plans.checkpoints import checkpoint_dir

    return f"{checkpoint_dir(spark).rstrip('/')}/{what}-{uuid.uuid4().hex[:12]}"


def registration_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-up bursts per client and hour, computed by a stream over the request log."""
    from rxflow.streaming import bursts
    from rxflow.sources.tables import table_path

    work = _scratch(spark, "registration-bursts")
    report = bursts.registration_bursts(bursts.request_stream(spark, table_path(folder, "api_requests")))
    bursts.run_report(report, f"{work}/out", f"{work}/checkpoint")
    still_open = bursts.open_windows(load_tables(spark, folder).api_requests, bursts.REGISTER, bursts.registration_bursts)
    return bursts.closed_windows(spark, f"{work}/out", "attempts").unionByName(still_open)


def failed_login_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed log-in bursts per client and quarter hour, from a stream joined to the accounts."""
    from rxflow.streaming import bursts
    from rxflow.sources.tables import table_path

    work = _scratch(spark, "failed-login-bursts")
    t = load_tables(spark, folder)

    def report(requests: DataFrame) -> DataFrame:
        return bursts.failed_login_bursts(requests, t.users)

    stream = bursts.request_stream(spark, table_path(folder, "api_requests"))
    bursts.run_report(report(stream), f"{work}/out", f"{work}/checkpoint")
    still_open = bursts.open_windows(t.api_requests, bursts.LOGIN, report)
    return bursts.closed_windows(spark, f"{work}/out", "failures").unionByName(still_open)


def _run_request_stream(spark: SparkSession, folder: str, kinds: tuple[str, ...], root: str | None) -> str:
    """Apply the requests that are new since the last call with the same ``root``, and return where the state lies."""
    from rxflow.sources.tables import table_path
    from rxflow.streaming import apply

    root = root or _lasting(spark, folder, "-".join(kinds) + "-stream")
    apply.run_to_end(spark, table_path(folder, "api_requests"), folder, f"{root}/state", f"{root}/checkpoint", kinds)
    return f"{root}/state"


def payment_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply new payments from the request log as a stream; one outcome row per payment request so far."""
    from rxflow.streaming import apply

    return apply.payment_outcome_columns(apply.outcomes(spark, _run_request_stream(spark, folder, ("payment",), root), "payment"))


def order_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Admit new orders from the request log as a stream; one outcome row per order request so far."""
    from rxflow.streaming import apply

    return apply.order_outcome_columns(apply.outcomes(spark, _run_request_stream(spark, folder, ("order",), root), "order"))


def apply_request_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Orders then payments per micro-batch; the outcome of every applied request with its kind."""
    from rxflow.streaming import apply

    state = _run_request_stream(spark, folder, ("order", "payment"), root)
    found = [
        apply.outcomes(spark, state, kind).select("request_id", "seq", F.lit(kind).alias("kind"), "outcome")
        for kind in ("order", "payment")
    ]
    return found[0].unionByName(found[1])


def _replay(spark: SparkSession, folder: str, root: str | None):
    """Replay the log and store what it adds and changes as one new version."""
    from rxflow.plans import replay

    before = load_tables(spark, folder)
    done = replay.replay_request_log(before)
    changed = [n for n in replay.REPLAYED_TABLES if n not in ("companies", "suppliers", *done.added)]
    return before, done, _store_changes(spark, folder, root, "replay", done.tables.select(changed), done.added)


def replay_request_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replay the whole request log in sequence; returns the row counts of all tables afterwards."""
    from rxflow.plans import replay

    return replay.row_counts(_replay(spark, folder, root)[2])


def stock_ledger(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stock card per medicine: every movement while the whole log is replayed in sequence."""
    from rxflow.plans import replay

    before, done, _ = _replay(spark, folder, root)
    return replay.stock_card(before, done)


def loyalty_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored points ledger with user names, newest first, with entry types."""
    t = load_tables(spark, folder)
    return reports.loyalty_history(t.reward_points, t.users)


def low_batch_alert_log(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The alert table after appending this run's low-lot alerts under fresh consecutive ids."""
    t = load_tables(spark, folder)
    return stock.append_low_batch_alerts(t.medicine_alerts, stock.low_batch_alerts(t, as_of))


def quarantined_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose body is missing or unreadable, with the reason, for follow-up."""
    return requests.quarantine(load_tables(spark, folder).api_requests)
