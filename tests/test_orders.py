"""Order admission and lot allocation against serial Python models."""

import datetime as dt

import pytest

from rxflow.operators import orders
from rxflow.plans import jobs
from rxflow.sources.tables import DERIVED_SCHEMAS, SCHEMAS, Tables
from tests.models import serial_check_stock, serial_fefo, serial_orders


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_allocate_batches_matches_serial_fefo(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in jobs.allocate_batches(spark, folder).collect()}
    assert got == serial_fefo(folder)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_place_orders_matches_serial_model(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.request_id: (r.seq, r.user_id, r.outcome, r.net_total, r.invoice_status)
           for r in jobs.place_orders(spark, folder).collect()}
    want = serial_orders(folder)
    assert set(got) == set(want)
    bad = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not bad, list(bad.items())[:5]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_check_stock_matches_serial_model(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.request_id: tuple(r)[1:] for r in jobs.check_stock(spark, folder).collect()}
    assert got == serial_check_stock(folder)


@pytest.mark.parametrize("along_the_log", [False, True])
def test_orders_that_can_never_be_met_take_no_part_in_admission(spark, monkeypatch, along_the_log):
    """Made-up orders; those for more than there ever was are refused without comparing them with the others."""
    item = lambda medicine, n: f'{{"id": {medicine}, "quantity": {n}}}'
    sent = [
        (item(1, 5), 0, "accepted"), (item(1, 11), 0, "insufficient_stock"), ('{"quantity": 1}', 0, "not_in_inventory"),
        (item(1, 6), 0, "insufficient_stock"), (item(2, 4), 0, "insufficient_batch_stock"), (item(1, 1), 30, "insufficient_points"),
        (item(1, 5) + "," + item(3, 1), 0, "not_in_inventory"), (item(1, 5), 20, "accepted"), (item(2, 1), 1, "insufficient_points"),
    ]
    start = dt.datetime(2026, 7, 1)
    body = '{"TotalAmount": 90, "redeemedPoints": %d, "items": [%s]}'
    given = {
        "users": [{"user_id": 1, "username": "ann", "reward_points": 20}],
        "inventory": [{"medicine_id": 1, "current_stock": 10}, {"medicine_id": 2, "current_stock": 100}],
        "medicine_batches": [{"batch_id": 1, "medicine_id": 1, "quantity": 12}, {"batch_id": 2, "medicine_id": 2, "quantity": 3}],
        "api_requests": [
            dict(request_id=f"r{k}", seq=k, ts=start, received_at=start, user_id=1, client="c", method="POST", path="/api/orders",
                 content_type="application/json", body=body % (points, items))
            for k, (items, points, _) in enumerate(sent)
        ],
    }
    t = Tables(spark, frames={n: spark.createDataFrame(given.get(n, []), s) for n, s in (SCHEMAS | DERIVED_SCHEMAS).items()})
    none = lambda columns: spark.createDataFrame([], columns)
    events = orders.LogEvents(
        none("medicine_id bigint, seq bigint, stock struct<current_stock: int>"), none("medicine_id bigint, seq bigint"),
        none("user_id bigint, seq bigint, points bigint"),
    )
    compared, admit = [], orders.admit
    monkeypatch.setattr(orders, "admit", lambda s, c, *rest, **more: compared.extend(r.seq for r in c.collect()) or admit(s, c, *rest, **more))
    run = orders.admit_orders(t, events=events if along_the_log else None)
    assert [r.outcome for r in run.outcomes.orderBy("seq").collect()] == [outcome for *_, outcome in sent]
    assert sorted(compared) == [0, 3, 7, 8]
