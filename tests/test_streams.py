"""Streams over the request log: same results as batch, whatever the micro-batch split and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from rxflow.operators import orders, payments
from rxflow.plans import jobs
from rxflow.sources import requests as rq
from rxflow.sources.snapshots import SnapshotStore
from rxflow.sources.tables import load_tables
from rxflow.streaming import apply, bursts
from tests.helpers import assert_matches_sql


def split_log(folder: str, parts: int) -> str:
    """Write the log as several files in arrival order, so a stream sees several micro-batches."""
    out = tempfile.mkdtemp(prefix="rxflow-log-")
    log = pq.read_table(os.path.join(folder, "api_requests.parquet")).sort_by("received_at")
    size = -(-log.num_rows // parts)
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(log.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # streams take files by age
    return out


def test_payment_stream_equals_batch_across_restart(spark, sf_small):
    log = split_log(sf_small, 4)
    work = tempfile.mkdtemp(prefix="rxflow-stream-")
    state, ckpt = f"{work}/state", f"{work}/ckpt"
    # First run stops after two files; the restart picks up the rest.
    q = apply.start_request_stream(spark, log, sf_small, state, ckpt, ("payment",), max_files_per_trigger=1,
                                   available_now=False)
    q.processAllAvailable()
    q.stop()
    apply.run_to_end(spark, log, sf_small, state, ckpt, ("payment",), max_files_per_trigger=1)
    got = {tuple(r) for r in apply.payment_outcome_columns(apply.outcomes(spark, state, "payment")).collect()}
    want = {tuple(r) for r in payments.settle_payments(load_tables(spark, sf_small), refuse_donated=False).outcomes.collect()}
    assert got == want
    store = SnapshotStore(spark, state, sf_small)
    assert len(store.versions()) >= 2
    stored = load_tables(spark, sf_small).donations
    donations = store.read("donations").join(stored, "donation_id", "left_anti")
    assert donations.count() == donations.select("invoice_id").distinct().count()


def test_order_stream_equals_batch(spark, sf_small):
    log = split_log(sf_small, 3)
    work = tempfile.mkdtemp(prefix="rxflow-stream-")
    apply.run_to_end(spark, log, sf_small, f"{work}/state", f"{work}/ckpt", ("order",), max_files_per_trigger=1)
    got = {tuple(r) for r in apply.order_outcome_columns(apply.outcomes(spark, f"{work}/state", "order")).collect()}
    want = {tuple(r) for r in orders.admit_orders(load_tables(spark, sf_small)).outcomes.collect()}
    assert got == want


def test_order_stream_only_adds_invoices(spark, sf_small, tmp_path):
    root = str(tmp_path)
    jobs.order_stream(spark, sf_small, root)
    store = SnapshotStore(spark, f"{root}/state", sf_small)
    full, appended, changed = store.table_locations("invoices")
    assert (full, len(appended), changed) == (None, 1, [])
    accepted = apply.outcomes(spark, store.root, "order").where("outcome = 'accepted'").count()
    assert store.read("invoices").count() == load_tables(spark, sf_small).invoices.count() + accepted


def test_request_stream_goes_on_where_it_stopped(spark, sf_small, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(sf_small):
        if name != "api_requests.parquet":
            (tables / name).symlink_to(os.path.join(sf_small, name))
    parts = split_log(sf_small, 2)
    log = tables / "api_requests.parquet"
    log.mkdir()
    seen = 0
    for name in sorted(os.listdir(parts)):
        os.link(os.path.join(parts, name), log / name)
        found = jobs.apply_request_stream(spark, str(tables), str(tmp_path / "stream")).collect()
        assert len(found) == len({r["request_id"] for r in found}) > seen
        seen = len(found)
    sent = load_tables(spark, sf_small).api_requests.where(rq.route_predicate("order") | rq.route_predicate("payment"))
    assert seen == sent.select("request_id").distinct().count()
    store = SnapshotStore(spark, str(tmp_path / "stream" / "state"), sf_small)
    taken = sum(r["n"] for r in [load_tables(spark, sf_small).inventory.selectExpr("sum(current_stock) n").first()])
    left = store.read("inventory").selectExpr("sum(current_stock) n").first()["n"]
    lines = store.read("order_items").join(load_tables(spark, sf_small).order_items, "order_item_id", "left_anti")
    assert taken - left == lines.selectExpr("sum(quantity) n").first()["n"] > 0


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_registration_bursts_stream(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(jobs.registration_bursts(spark, folder), folder, bursts.REGISTRATION_BURSTS_SQL)


def test_bursts_are_appended_once_as_their_windows_close(spark, sf_medium):
    log, work = split_log(sf_medium, 4), tempfile.mkdtemp(prefix="rxflow-bursts-")
    for _ in range(2):  # the second run finds nothing new and must append nothing
        stream = bursts.registration_bursts(bursts.request_stream(spark, log, max_files_per_trigger=1))
        bursts.run_report(stream, f"{work}/out", f"{work}/checkpoint")
    requests = load_tables(spark, sf_medium).api_requests
    closed = [tuple(r) for r in bursts.closed_windows(spark, f"{work}/out", "attempts").collect()]
    still_open = [tuple(r) for r in bursts.open_windows(requests, bursts.REGISTER, bursts.registration_bursts).collect()]
    assert closed
    assert sorted(closed + still_open) == sorted(tuple(r) for r in bursts.registration_bursts(requests).collect())


def test_no_bursts_in_an_empty_log(spark, sf_small):
    requests = load_tables(spark, sf_small).api_requests.limit(0)
    assert bursts.open_windows(requests, bursts.REGISTER, bursts.registration_bursts).count() == 0


def test_failed_login_bursts_stream_equals_batch(spark, sf_medium):
    t = load_tables(spark, sf_medium)
    got = {tuple(r) for r in jobs.failed_login_bursts(spark, sf_medium).collect()}
    want = {tuple(r) for r in bursts.failed_login_bursts(t.api_requests, t.users).collect()}
    assert got == want and got


def test_failed_login_bursts_sql(spark, sf_medium):
    assert_matches_sql(jobs.failed_login_bursts(spark, sf_medium), sf_medium, bursts.FAILED_LOGIN_BURSTS_SQL)


def test_requests_of_a_micro_batch_are_compared_only_with_what_was_applied(spark, sf_small, tmp_path, monkeypatch):
    """The first micro-batch has nothing to be compared with; a second one with the same requests changes nothing."""
    given, admit = [], apply.admit_orders
    monkeypatch.setattr(apply, "admit_orders", lambda t, new: given.append(new) or admit(t, new))
    log = load_tables(spark, sf_small).api_requests.filter("seq <= 300")
    store = SnapshotStore(spark, str(tmp_path / "state"), sf_small)
    found = []
    for batch_id in (0, 1):
        apply.apply_batch(spark, store, log, batch_id, ("order", "payment"))
        found.append(sorted(tuple(r) for k in ("order", "payment") for r in apply.outcomes(spark, store.root, k).select("request_id", "outcome").collect()))
    first = given[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in first and "Join" not in first
    assert found[0] and found[0] == found[1]
