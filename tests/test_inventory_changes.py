"""Inventory and catalog changes on small tables built by the tests (all values made up)."""

from decimal import Decimal

import pytest

from rxflow.operators import inventory
from rxflow.sources.tables import SCHEMAS, Tables

REQ = "request_id string, seq bigint, ts timestamp, received_at timestamp, user_id bigint, client string, method string, path string, content_type string, body string"


def req(i, user, method, path, body, ct="application/json"):
    import datetime as dt
    t = dt.datetime(2026, 7, 1) + dt.timedelta(minutes=i)
    return (f"r{i}", i, t, t, user, "10.0.0.1", method, path, ct if body is not None else None, body)


@pytest.fixture()
def base(spark):
    frames = {
        "users": spark.createDataFrame([(1, "boss", None, None, "admin", 0), (2, "clerk", None, None, "Admin", 0)], SCHEMAS["users"]),
        "companies": spark.createDataFrame([(7, "Acme", None, None, None, None), (3, "Bolt", None, None, None, None)], SCHEMAS["companies"]),
        "medicines": spark.createDataFrame([(100, "Old", None, 3, None, None, Decimal("5.00"))], SCHEMAS["medicines"]),
        "inventory": spark.createDataFrame([(100, "Old", "General", 50, None, "normal", 50, None)], SCHEMAS["inventory"]),
        "medicine_suppliers": spark.createDataFrame([(100, 1, Decimal("4.00"))], SCHEMAS["medicine_suppliers"]),
        "order_items": spark.createDataFrame([(1, 1, 100, 2, None), (2, 1, 100, 1, None)], SCHEMAS["order_items"]),
        "medicine_batches": spark.createDataFrame([], SCHEMAS["medicine_batches"]),
    }
    return spark, frames


def test_upsert_new_id_twice_keeps_first_price_and_last_supply_price(base):
    spark, frames = base
    api = spark.createDataFrame([
        req(1, 1, "POST", "/api/inventory", '{"MedicineID":200,"MedicineName":"New","CurrentStock":"12abc","SupplierID":2,"Price":"10"}'),
        req(2, 1, "POST", "/api/inventory", '{"MedicineID":200,"MedicineName":"New","CurrentStock":"30","SupplierID":2,"Price":"20"}'),
        req(3, 2, "POST", "/api/inventory", '{"MedicineID":300,"MedicineName":"Ignored","CurrentStock":"5"}'),
        req(4, 1, "POST", "/api/inventory", '{"MedicineName":"Fresh","CurrentStock":"","Category":""}'),
        req(5, 1, "POST", "/api/inventory", '{"MedicineName":"Bad","CurrentStock":"abc"}'),
        req(6, 1, "POST", "/api/inventory", "MedicineID=0&MedicineName=Form+One&CurrentStock=7.9", "application/x-www-form-urlencoded"),
    ], REQ)
    t = Tables(spark, frames=frames | {"api_requests": api})
    change = inventory.upsert_inventory(t)
    inv = {r.medicine_id: r for r in change.tables.inventory.collect()}
    assert inv[200].current_stock == 30 and inv[200].status == "low" and inv[200].total_quantity == 30
    assert 300 not in inv
    assert inv[201].medicine_name == "Fresh" and inv[201].category == "General" and inv[201].status == "out-of-stock"
    assert inv[202].medicine_name == "Form One" and inv[202].current_stock == 7
    meds = {r.id: r for r in change.tables.medicines.collect()}
    assert meds[200].price == Decimal("10.00") and meds[200].description == "Inventory item: New"
    assert meds[200].company_id == 3
    links = {(r.medicine_id, r.supplier_id): r.supply_price for r in change.tables.medicine_suppliers.collect()}
    assert links == {(100, 1): Decimal("4.00"), (200, 2): Decimal("20.00")}
    assert {r.request_id: r.reject_reason for r in change.quarantine.collect()} == {"r5": "bad_stock"}


def test_update_only_overwrites_existing_rows_and_reprices(base):
    spark, frames = base
    api = spark.createDataFrame([
        req(1, 1, "PUT", "/api/inventory/100", '{"MedicineName":"","Category":"Pain","CurrentStock":"15","SupplierID":1,"Price":"9.5"}'),
        req(2, 1, "PUT", "/api/inventory/555", '{"MedicineName":"Ghost","CurrentStock":"15","Price":"3"}'),
        req(3, 1, "PUT", "/api/inventory/100", '{"MedicineName":"Late","CurrentStock":"16","Price":"abc"}'),
    ], REQ)
    t = Tables(spark, frames=frames | {"api_requests": api})
    change = inventory.update_inventory(t)
    inv = {r.medicine_id: r for r in change.tables.inventory.collect()}
    assert set(inv) == {100}
    assert inv[100].medicine_name == "Late" and inv[100].category is None and inv[100].status == "critical"
    meds = {r.id: r.price for r in change.tables.medicines.collect()}
    assert meds[100] == Decimal("9.50")
    links = {(r.medicine_id, r.supplier_id): r.supply_price for r in change.tables.medicine_suppliers.collect()}
    assert links[(100, 1)] == Decimal("9.50")


def test_add_and_delete_medicines(base):
    spark, frames = base
    api = spark.createDataFrame([
        req(1, 1, "POST", "/api/medicines", '{"ID":500,"Name":"A","CompanyID":7,"Price":1.5}'),
        req(2, 1, "POST", "/api/medicines", '{"ID":500,"Name":"B","CompanyID":7,"Price":2}'),
        req(3, 1, "POST", "/api/medicines", '{"ID":501,"Name":"C","CompanyID":99,"Price":2}'),
        req(4, 1, "POST", "/api/medicines", '{"ID":502,"Name":"","CompanyID":7,"Price":2}'),
        req(5, 1, "POST", "/api/medicines", '{"ID":100,"Name":"D","CompanyID":7,"Price":2}'),
        req(6, 1, "POST", "/api/medicines", '{"ID":503,'),
        req(7, 9, "POST", "/api/medicines", '{"ID":504,"Name":"E","CompanyID":7,"Price":2}'),
        req(8, 1, "DELETE", "/api/medicines/100", None),
        req(9, 1, "DELETE", "/api/medicines/100", None),
    ], REQ)
    t = Tables(spark, frames=frames | {"api_requests": api})
    outcomes, after = inventory.add_medicines(t)
    got = {r.request_id: (r.medicine_id, r.outcome) for r in outcomes.collect()}
    assert got == {"r1": (500, "added"), "r2": (500, "duplicate_id"), "r3": (501, "unknown_company"),
                   "r4": (502, "missing_field"), "r5": (100, "duplicate_id"), "r6": (None, "malformed")}
    assert {r.id for r in after.medicines.collect()} == {100, 500}
    deleted, cascade = inventory.delete_medicines(t)
    assert {r.request_id: (r.outcome, r.removed_lines) for r in deleted.collect()} == {
        "r8": ("deleted", 2), "r9": ("not_found", 0)}
    assert cascade.order_items.count() == 0 and cascade.inventory.count() == 0
    assert cascade.medicine_suppliers.count() == 0 and cascade.medicines.count() == 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_upserts_and_edits_match_serial_model(spark, request, which):
    from rxflow.plans import jobs
    from rxflow.sources.tables import load_tables
    from tests.models import serial_updates, serial_upserts, table

    folder = request.getfixturevalue(which)
    want_inv, want_stubs, up_links = serial_upserts(folder)
    assert {tuple(r) for r in jobs.upsert_inventory(spark, folder).collect()} == want_inv
    assert {tuple(r) for r in jobs.backfill_medicines(spark, folder).collect()} == want_stubs
    want_upd, upd_links = serial_updates(folder)
    assert {tuple(r) for r in jobs.update_inventory(spark, folder).collect()} == want_upd
    # Supplier links: stored rows, then upserts and edits merged in seq order (last wins per pair).
    links = {(r["medicine_id"], r["supplier_id"]): r["supply_price"] for r in table(folder, "medicine_suppliers")}
    t = load_tables(spark, folder)
    subs = inventory.admin_submissions(t)
    merged = sorted(
        [(r.seq, r.medicine_id, r.supplier_id, r.price) for r in
         inventory.upsert_inventory(t, submissions=subs).applied.collect() if r.supplier_id]
        + [(r.seq, r.medicine_id, r.supplier_id, r.price) for r in
           inventory.update_inventory(t, submissions=subs).applied.collect() if r.supplier_id]
    )
    for _, mid, sup, price in merged:
        links[(mid, sup)] = price
    got = {(r.medicine_id, r.supplier_id): r.supply_price for r in jobs.upsert_supplier_prices(spark, folder).collect()}
    assert got == links


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_medicine_adds_and_deletes_match_serial_model(spark, request, which):
    from rxflow.plans import jobs
    from tests.models import serial_medicine_changes

    folder = request.getfixturevalue(which)
    adds, deletes = serial_medicine_changes(folder)
    assert {r.request_id: (r.seq, r.medicine_id, r.outcome) for r in jobs.add_medicines(spark, folder).collect()} == adds
    assert {r.request_id: tuple(r)[1:] for r in jobs.delete_medicines(spark, folder).collect()} == deletes
