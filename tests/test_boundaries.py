"""Boundary scenarios of the sequential operators on small tables built by the test (all made up)."""

import datetime as dt
from decimal import Decimal

from rxflow.operators import allocation, orders, reports
from rxflow.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2026, 7, 1)


def request(i, user, method, path, body):
    ts = T0 + dt.timedelta(minutes=i)
    return (f"r{i}", i, ts, ts, user, "10.0.0.9", method, path, "application/json", body)


def order_body(lines, total="100"):
    items = ",".join(f'{{"MedicineID":{m},"Quantity":{q}}}' for m, q in lines)
    return f'{{"items":[{items}],"TotalAmount":{total}}}'


def tables(spark, api, stock=10, lots=((1, None, 20),)):
    return Tables(spark, frames={
        "api_requests": spark.createDataFrame(api, SCHEMAS["api_requests"]),
        "users": spark.createDataFrame([(5, "u5", "u5@x.io", None, "user", 0)], SCHEMAS["users"]),
        "pharmacies": spark.createDataFrame([(9, "P", None, None, "p@x.io", None, None, None, None, None, None)],
                                            SCHEMAS["pharmacies"]),
        "suppliers": spark.createDataFrame([], SCHEMAS["suppliers"]),
        "inventory": spark.createDataFrame([(7, "M", None, stock, None, "normal", stock, None)], SCHEMAS["inventory"]),
        "medicine_batches": spark.createDataFrame(
            [(b, 7, 1, None, None, e, q, 100) for b, e, q in lots], SCHEMAS["medicine_batches"]),
        "purchase_orders": spark.createDataFrame([], SCHEMAS["purchase_orders"]),
        "order_items": spark.createDataFrame([], SCHEMAS["order_items"]),
        "invoices": spark.createDataFrame([], SCHEMAS["invoices"]),
    })


def test_fefo_takes_null_expiry_first_then_earliest(spark):
    lots = ((1, dt.date(2027, 6, 1), 10), (2, None, 3), (3, dt.date(2027, 1, 1), 5))
    t = tables(spark, [request(1, 5, "POST", "/api/orders", order_body([(7, 9)]))], lots=lots)
    got = sorted((r.batch_id, r.units) for r in allocation.allocate_batches(t.api_requests, t.medicine_batches).collect())
    assert got == [(1, 1), (2, 3), (3, 5)]


def test_rejected_order_consumes_nothing(spark):
    api = [request(i, 5, "POST", "/api/orders", order_body([(7, q)])) for i, q in ((1, 8), (2, 5), (3, 2))]
    outcomes, after = orders.place_orders(tables(spark, api))
    got = {r.request_id: r.outcome for r in outcomes.collect()}
    assert got == {"r1": "accepted", "r2": "insufficient_stock", "r3": "accepted"}
    inv = after.inventory.first()
    assert (inv.current_stock, inv.total_quantity, inv.status) == (0, 0, "out-of-stock")
    assert sum(r.quantity for r in after.medicine_batches.collect()) == 10
    assert sorted(r.order_id for r in after.purchase_orders.collect()) == [1, 2]
    assert {r.payment_status for r in after.invoices.collect()} == {"Pending"}


def test_repeated_lines_are_checked_as_one_sum(spark):
    api = [request(1, 5, "POST", "/api/orders", order_body([(7, 6), (7, 6)]))]
    outcomes, _ = orders.place_orders(tables(spark, api))
    assert outcomes.first().outcome == "insufficient_stock"


def test_pending_orders_cutoff_is_midnight_of_the_order_date(spark):
    t = Tables(spark, frames={
        "users": spark.createDataFrame([(5, "u5", None, None, "user", 0)], SCHEMAS["users"]),
        "purchase_orders": spark.createDataFrame(
            [(1, 5, None, None, dt.date(2024, 3, 1), Decimal("10.00"))], SCHEMAS["purchase_orders"]),
        "invoices": spark.createDataFrame(
            [(1, 1, dt.date(2024, 3, 1), Decimal("10.00"), "Pending")], SCHEMAS["invoices"]),
    })
    at_midnight = reports.pending_orders(t, dt.datetime(2024, 3, 31, 0, 0)).first().pending_orders
    at_noon = reports.pending_orders(t, dt.datetime(2024, 3, 31, 12, 0)).first().pending_orders
    assert (at_midnight, at_noon) == (1, 0)
