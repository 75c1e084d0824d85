"""Invoice settlement: payment status changes, donations and loyalty points.

Applied one at a time, a payment only depends on earlier payments of the same
invoice, and ``Paid`` is final. So the sequence needs no loop: per invoice,
the first valid request asking for ``Paid`` (while the stored status is not
``Paid``) is the payment; valid requests before it overwrite the status,
requests after it change nothing (``Paid`` again) or are refused (anything
else). That is one grouped ``min`` per invoice and a join back.

Statuses compare exactly (``paid`` is not ``Paid``), and a missing or empty
status means ``Paid``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.operators.prefix import append_with_ids, running_last, seq_chunk
from rxflow.plans.checkpoints import cut_lineage
from rxflow.sources import requests as rq
from rxflow.sources.tables import Tables, created_seq

PAID = "Paid"
DONATION_RATE = "0.025"


def donation_amount(total: Column) -> Column:
    """2.5% of the invoice total, rounded half up to cents."""
    return F.round(total * F.lit(DONATION_RATE).cast("decimal(4,3)"), 2).cast("decimal(18,2)")


def payment_requests(api_requests: DataFrame) -> DataFrame:
    """Payment requests, one per request id, with the requested status."""
    parsed = rq.parse(rq.of_kinds(api_requests, "payment"))
    status = rq.field("paymentStatus")
    return parsed.select(
        "request_id",
        "seq",
        "ts",
        "user_id",
        F.col("target_id").alias("invoice_id"),
        F.col("fields").isNotNull().alias("readable"),
        F.when(status.isNull() | (status == ""), F.lit(PAID)).otherwise(status).alias("requested"),
    )


def read_payments(api_requests: DataFrame) -> DataFrame:
    """The payment requests, stored, so that request bodies are parsed once however often they are read."""
    return cut_lineage(api_requests.sparkSession, payment_requests(api_requests))


@dataclass(frozen=True)
class PaymentRun:
    outcomes: DataFrame  # request_id, seq, invoice_id, outcome, new_status, donation_amount, points_awarded
    paid: DataFrame  # request_id, seq, ts, invoice_id, user_id, order_id, donation_amount, points_awarded


def settle_payments(
    t: Tables, api_requests: DataFrame | None = None, refuse_donated: bool = True, requests: DataFrame | None = None
) -> PaymentRun:
    """Decide every payment request in seq order, exactly as serial application would.

    With ``refuse_donated`` an invoice that has a donation but is no longer paid (a refund, say) can't be
    paid again; without, its next payment counts as its first. Invoices may have a ``created_seq``, the request
    that creates them. ``requests`` are the payment requests where they have been read before.
    """
    if requests is None:
        requests = read_payments(t.api_requests if api_requests is None else api_requests)
    owners = t.invoices.join(
        t.purchase_orders.select("order_id", F.col("user_id").alias("owner_id")), "order_id", "inner"
    ).select("invoice_id", "order_id", "owner_id", "total_amount", F.col("payment_status").alias("stored"), created_seq(t.invoices).alias("_since"))
    donations = t.donations if refuse_donated else t.donations.limit(0)
    donated = donations.select("invoice_id").distinct().withColumn("has_donation", F.lit(True))
    joined = requests.join(owners, "invoice_id", "left").join(donated, "invoice_id", "left")
    valid = F.col("readable") & F.col("owner_id").isNotNull() & (F.col("owner_id") == F.col("user_id")) & (F.col("_since") < F.col("seq"))
    # Read by the first payments and by both halves of the forward fill below.
    joined = cut_lineage(t.spark, joined.withColumn("valid", F.coalesce(valid, F.lit(False))))
    stored_paid = F.coalesce(F.col("stored") == PAID, F.lit(False))
    can_pay = ~stored_paid & F.col("has_donation").isNull()
    first_paid = (
        joined.filter(F.col("valid") & (F.col("requested") == PAID) & can_pay)
        .groupBy("invoice_id")
        .agg(F.min("seq").alias("paid_seq"))
    )
    j = joined.join(first_paid, "invoice_id", "left")
    paid_before = stored_paid | (F.col("paid_seq").isNotNull() & (F.col("seq") > F.col("paid_seq")))
    outcome = (
        F.when(~F.col("readable"), "malformed")
        .when(~F.col("valid"), "not_found")
        .when(F.col("seq") == F.col("paid_seq"), "paid")
        .when(paid_before & (F.col("requested") == PAID), "unchanged")
        .when(paid_before, "rejected_final")
        .when(F.col("requested") == PAID, "donation_exists")
        .otherwise("status_set")
    )
    j = j.withColumn("outcome", outcome)
    # Status in force before a refused first payment: the last overwrite before it, else the stored
    # one (chunked forward fill, so an invoice with very many requests is still spread over tasks).
    j = running_last(
        j, ["invoice_id"], "seq", seq_chunk("seq"),
        {"last_set": F.when(F.col("outcome") == "status_set", F.col("requested"))},
    )
    new_status = (
        F.when(F.col("outcome").isin("paid", "unchanged", "rejected_final"), F.lit(PAID))
        .when(F.col("outcome") == "status_set", F.col("requested"))
        .when(F.col("outcome") == "donation_exists", F.coalesce(F.col("last_set"), F.col("stored")))
    )
    is_paid = F.col("outcome") == "paid"
    j = j.withColumns(
        {
            "new_status": new_status,
            "donation_amount": F.when(is_paid, donation_amount(F.col("total_amount"))),
            "points_awarded": F.when(is_paid, F.floor(F.col("total_amount")).cast("bigint")),
        }
    )
    j = cut_lineage(t.spark, j)
    outcomes = j.select(
        "request_id", "seq", "invoice_id", "outcome", "new_status", "donation_amount", "points_awarded"
    )
    paid = j.filter(is_paid).select(
        "request_id", "seq", "ts", "invoice_id", "user_id", "order_id", "donation_amount", "points_awarded"
    )
    return PaymentRun(outcomes, paid)


def change_points(users: DataFrame, change: DataFrame) -> DataFrame:
    """The accounts with ``change`` (user_id, points) added to their balance; a missing balance counts as 0."""
    balance = F.coalesce(F.col("reward_points"), F.lit(0)) + F.col("points")
    changed = F.when(F.col("points").isNull(), F.col("reward_points")).otherwise(balance).cast("bigint").alias("reward_points")
    return users.join(change, "user_id", "left").select(*[changed if c == "reward_points" else F.col(c) for c in users.columns])


def set_statuses(invoices: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The invoices with the last status that a payment request set."""
    final = outcomes.filter(F.col("outcome").isin("paid", "status_set")).groupBy("invoice_id").agg(
        F.max_by("new_status", "seq").alias("final_status")
    )
    status = F.coalesce(F.col("final_status"), F.col("payment_status")).alias("payment_status")
    return invoices.join(final, "invoice_id", "left").select(
        *[status if c == "payment_status" else F.col(c) for c in invoices.columns]
    )


def new_donations(paid: DataFrame) -> DataFrame:
    return paid.select("seq", "invoice_id", "donation_amount", F.col("ts").alias("donation_date"))


def earned_points(paid: DataFrame) -> DataFrame:
    """Ledger entries of the points that first payments earn."""
    return paid.select(
        "seq", "user_id", "order_id", F.col("points_awarded").alias("points_earned"),
        F.lit(0).cast("bigint").alias("points_redeemed"), F.col("ts").alias("transaction_date"),
    )


def book_payments(t: Tables, run: PaymentRun, new_rows: dict[str, DataFrame] | None = None) -> Tables:
    """Write the effects: invoice statuses, one donation per paid invoice, ledger rows, balances.

    When ``new_rows`` is given it receives just the appended ``donations`` and
    ``reward_points`` rows.
    """
    donations, added = append_with_ids(t.donations, new_donations(run.paid), "donation_id", ["seq"])
    ledger, entries = append_with_ids(t.reward_points, earned_points(run.paid), "reward_point_id", ["seq"])
    credit = run.paid.groupBy("user_id").agg(F.sum("points_awarded").alias("points"))
    if new_rows is not None:
        new_rows["donations"] = added.select(*t.donations.columns)
        new_rows["reward_points"] = entries.select(*t.reward_points.columns)
    return t.replace(
        invoices=set_statuses(t.invoices, run.outcomes), donations=donations, reward_points=ledger,
        users=change_points(t.users, credit),
    )


def apply_payments(t: Tables, api_requests: DataFrame | None = None) -> tuple[DataFrame, Tables]:
    """Settle payment requests; returns (outcome per request, new tables)."""
    run = settle_payments(t, api_requests)
    return run.outcomes, book_payments(t, run)


def donation_stats(donations: DataFrame) -> DataFrame:
    """Count and total of donations; (0, 0.00) when there are none."""
    return donations.agg(
        F.count(F.lit(1)).alias("donation_count"),
        F.coalesce(F.sum("donation_amount"), F.lit(0)).cast("decimal(18,2)").alias("donation_total"),
    )
