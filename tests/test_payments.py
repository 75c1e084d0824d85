"""Invoice settlement against a serial Python model, and its table effects."""

from decimal import Decimal

import pytest

from rxflow.operators import payments
from rxflow.plans import jobs
from rxflow.sources.tables import empty_table, load_tables
from tests.models import serial_payments


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_apply_payments_matches_serial_model(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.request_id: tuple(r)[1:] for r in jobs.apply_payments(spark, folder).collect()}
    want = serial_payments(folder)
    assert got == want


def test_donation_stats_and_replay(spark, sf_small):
    t = load_tables(spark, sf_small)
    want = [v for v in serial_payments(sf_small).values() if v[2] == "paid"]
    stats = jobs.donation_stats(spark, sf_small).first()
    assert stats.donation_count == len(want)
    assert stats.donation_total == sum((v[4] for v in want), Decimal("0.00"))

    t = t.replace(donations=empty_table(spark, "donations"))
    outcomes, after = payments.apply_payments(t)
    statuses = {r.invoice_id: r.payment_status for r in after.invoices.collect()}
    assert after.donations.count() == len(want)
    assert after.donations.select("invoice_id").distinct().count() == len(want)
    # Replaying the same requests on the settled tables changes nothing.
    again_outcomes, again = payments.apply_payments(after)
    assert {r.invoice_id: r.payment_status for r in again.invoices.collect()} == statuses
    assert again.donations.count() == len(want)
    assert {r.outcome for r in again_outcomes.collect()} <= {
        "malformed", "not_found", "unchanged", "rejected_final", "status_set"}
    balances = {r.user_id: r.reward_points for r in after.users.collect()}
    assert {r.user_id: r.reward_points for r in again.users.collect()} == balances


def test_existing_donation_blocks_first_payment(spark):
    import datetime as dt

    from rxflow.sources.tables import SCHEMAS, DERIVED_SCHEMAS, Tables

    # Made-up rows: invoice 1 already has a donation, invoice 2 does not.
    ts = dt.datetime(2026, 7, 1)
    api = spark.createDataFrame(
        [
            ("a", 1, ts, ts, 7, "c", "PUT", "/api/invoices/1/payment", "application/json", '{"paymentStatus":"Processing"}'),
            ("b", 2, ts, ts, 7, "c", "PUT", "/api/invoices/1/payment", "application/json", "{}"),
            ("c", 3, ts, ts, 7, "c", "PUT", "/api/invoices/2/payment", "application/json", '{"paymentStatus":""}'),
            ("d", 4, ts, ts, 8, "c", "PUT", "/api/invoices/2/payment", "application/json", '{"paymentStatus":"Paid"}'),
            ("e", 5, ts, ts, 7, "c", "PUT", "/api/invoices/2/payment", "application/json", '{"paymentStatus":"Pending"}'),
        ],
        SCHEMAS["api_requests"],
    )
    t = Tables(spark, frames={
        "api_requests": api,
        "invoices": spark.createDataFrame(
            [(1, 10, ts.date(), Decimal("1.40"), "Pending"), (2, 11, ts.date(), Decimal("100.20"), "Pending")],
            SCHEMAS["invoices"]),
        "purchase_orders": spark.createDataFrame(
            [(10, 7, None, None, ts.date(), None), (11, 7, None, None, ts.date(), None)], SCHEMAS["purchase_orders"]),
        "users": spark.createDataFrame([(7, "u", None, None, "user", None)], SCHEMAS["users"]),
        "donations": spark.createDataFrame([(1, 1, Decimal("0.04"), ts)], DERIVED_SCHEMAS["donations"]),
    })
    outcomes, after = payments.apply_payments(t)
    got = {r.request_id: (r.outcome, r.new_status, r.donation_amount, r.points_awarded) for r in outcomes.collect()}
    assert got == {
        "a": ("status_set", "Processing", None, None),
        "b": ("donation_exists", "Processing", None, None),
        "c": ("paid", "Paid", Decimal("2.51"), 100),
        "d": ("not_found", None, None, None),
        "e": ("rejected_final", "Paid", None, None),
    }
    assert {r.user_id: r.reward_points for r in after.users.collect()} == {7: 100}
    assert after.donations.count() == 2
