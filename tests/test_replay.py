"""The replayed log against applying every request in turn."""

import pytest
from pyspark.sql import functions as F

from rxflow.operators import catalog_log
from rxflow.plans import jobs
from rxflow.plans.replay import replay_request_log, stock_card
from rxflow.sources.snapshots import SnapshotStore
from rxflow.sources.tables import load_tables
from tests.log_model import NAMES, Model, requests_of, serial_log


def plain(rows, columns):
    """Rows to compare: pandas reads whole numbers of columns with nulls as floats."""
    whole = lambda v: int(v) if isinstance(v, float) else v
    return sorted(tuple(str(whole(r[c])) for c in columns) for r in rows)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_equals_serial_application(spark, request, which):
    folder = request.getfixturevalue(which)
    t = load_tables(spark, folder)
    model = serial_log(folder)
    done = replay_request_log(t)
    card = stock_card(t, done).collect()
    assert sorted(map(tuple, card), key=str) == sorted(model.card, key=str)
    for name in NAMES:
        columns = t[name].columns
        times = {c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) for c, kind in t[name].dtypes if kind == "timestamp"}
        found = done.tables[name].select(*[times.get(c, F.col(c)) for c in columns]).collect()
        wanted = [
            r | {c: r[c] and r[c].strftime("%Y-%m-%d %H:%M:%S.%f") for c in times} for r in model.rows[name]
        ]
        got, want = plain(found, columns), plain(wanted, columns)
        assert got == want, (name, set(got) ^ set(want))


def test_catalog_effects_equal_serial_application(spark, odd_dir, tmp_path):
    t = load_tables(spark, odd_dir)
    given = {name: {tuple(str(v) for v in r) for r in t[name].collect()} for name in jobs.CATALOG_TABLES}
    paths = ["/api/inventory.*", "/api/medicines.*"]
    log = [dict(r) for method in ("POST", "PUT", "DELETE") for path in paths for r in requests_of(odd_dir, method, path)]
    model = Model(odd_dir).run(log)
    rows = jobs.catalog_effects(spark, odd_dir, str(tmp_path)).collect()
    stored = SnapshotStore(spark, str(tmp_path), odd_dir)
    for name in jobs.CATALOG_TABLES:
        columns = [c for c in t[name].columns if c != "alert_date"]
        assert plain(stored.read(name).collect(), columns) == plain(model.rows[name], columns), name
        after = {tuple(str(v) for v in r) for r in stored.read(name).collect()}
        keys = 2 if name == "medicine_suppliers" else 1
        differ = {r[:keys] for r in given[name] ^ after}
        assert len(differ) == sum(r["table_name"] == name for r in rows), name
    assert stored.read("rejected_requests").count() == catalog_log.follow_catalog(t).rejected.count() > 0


def test_small_mixed_log(spark, tmp_path):
    """Made-up requests that each depend on earlier ones of other kinds."""
    import datetime as dt
    from decimal import Decimal

    from rxflow.sources.tables import DERIVED_SCHEMAS, SCHEMAS, Tables

    start = dt.datetime(2026, 7, 1)
    order = lambda n, points=0: f'{{"TotalAmount": 500, "redeemedPoints": {points}, "items": [{{"id": 1, "quantity": {n}}}]}}'
    stock = lambda n: f'{{"MedicineID": 1, "MedicineName": "Mend", "CurrentStock": "{n}"}}'
    sent = [
        (1, "POST", "/api/inventory", stock(10)), (1, "POST", "/api/orders", order(8)), (1, "POST", "/api/orders", order(5)),
        (1, "POST", "/api/inventory", stock(0)), (1, "POST", "/api/orders", order(1)), (1, "POST", "/api/inventory", stock(30)),
        (2, "POST", "/api/orders", order(1)),  # by an account that doesn't exist yet
        (None, "POST", "/auth/register", '{"username": "ann", "email": "boss@x.org"}'),
        (1, "PUT", "/api/profile", '{"email": "new@x.org"}'),
        (None, "POST", "/auth/register", '{"username": "ann", "email": "boss@x.org", "role": "admin"}'),
        (2, "POST", "/api/orders", order(2)), (2, "POST", "/api/orders", order(2, 400)),
        (2, "PUT", "/api/invoices/2/payment", "{}"), (2, "POST", "/api/orders", order(2, 400)),
        (2, "PUT", "/api/invoices/3/payment", "{}"), (2, "POST", "/api/orders", order(2, 200)),
        (2, "DELETE", "/api/inventory/1", None), (1, "POST", "/api/orders", order(1)), (2, "PUT", "/api/inventory/1", stock(7)),
        (2, "POST", "/api/inventory", stock(9)), (1, "POST", "/api/orders", order(3)), (1, "DELETE", "/api/medicines/1", None),
        (1, "POST", "/api/inventory", stock(9)), (1, "POST", "/api/orders", order(1)),
    ]
    log = [
        (f"r{k}", k, start, start, user, "c", method, path, "application/json" if body else None, body)
        for k, (user, method, path, body) in enumerate(sent)
    ]
    given = {
        "users": [(1, "boss", "boss@x.org", None, "admin", None)],
        "medicine_batches": [(1, 1, None, None, None, None, 12, None), (2, 1, None, None, None, start.date(), 20, None)],
        "order_items": [(1, 1, 1, 2, None)],
    }
    schemas = SCHEMAS | DERIVED_SCHEMAS
    frames = {name: spark.createDataFrame(given.get(name, []), schemas[name]) for name in NAMES}
    frames["api_requests"] = spark.createDataFrame(log, SCHEMAS["api_requests"])
    t = Tables(spark, frames=frames)
    rows = {name: [dict(zip(schemas[name].names, r, strict=True)) for r in given.get(name, [])] for name in NAMES}
    model = Model(None, rows).run([dict(zip(SCHEMAS["api_requests"].names, r, strict=True)) for r in log])
    done = replay_request_log(t)
    card = sorted(map(tuple, stock_card(t, done).collect()), key=lambda r: r[1])
    assert card == model.card
    assert [(r[3], r[5]) for r in card[:4]] == [("set", 10), ("sold", 2), ("set", 0), ("set", 30)]
    for name in NAMES:
        assert plain(done.tables[name].collect(), t[name].columns) == plain(model.rows[name], t[name].columns), name
    assert Decimal(done.tables.donations.count()) == 2


def test_stock_of_orders_is_found_once(spark, monkeypatch):
    """Made-up requests: an order is paid for with points that an earlier one earns, so orders are admitted twice."""
    import datetime as dt

    from rxflow.operators import orders
    from rxflow.sources.tables import DERIVED_SCHEMAS, SCHEMAS, Tables

    start = dt.datetime(2026, 7, 1)
    order = '{"TotalAmount": 500, "redeemedPoints": %d, "items": [{"id": 1, "quantity": 1}]}'
    sent = [("POST", "/api/orders", order % 0), ("PUT", "/api/invoices/1/payment", "{}"), ("POST", "/api/orders", order % 400)]
    given = {
        "users": [{"user_id": 1, "username": "ann"}],
        "inventory": [{"medicine_id": 1, "current_stock": 5}],
        "medicine_batches": [{"batch_id": 1, "medicine_id": 1, "quantity": 5}],
        "api_requests": [
            dict(request_id=f"r{k}", seq=k, ts=start, received_at=start, user_id=1, client="c", method=method, path=path,
                 content_type="application/json", body=body)
            for k, (method, path, body) in enumerate(sent)
        ],
    }
    t = Tables(spark, frames={n: spark.createDataFrame(given.get(n, []), s) for n, s in (SCHEMAS | DERIVED_SCHEMAS).items()})
    periods, admissions = [], []
    stock_periods, admit = orders.stock_periods, orders.admit
    monkeypatch.setattr(orders, "stock_periods", lambda *args: periods.append(1) or stock_periods(*args))
    monkeypatch.setattr(orders, "admit", lambda *args, **more: admissions.append(1) or admit(*args, **more))
    done = replay_request_log(t)
    assert [r.outcome for r in done.orders.outcomes.orderBy("seq").collect()] == ["accepted", "accepted"]
    assert (len(periods), len(admissions)) == (1, 2)
