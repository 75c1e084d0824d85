"""Order, invoice, account and dashboard reports."""

import json

import pytest

from rxflow.operators import reports
from rxflow.plans import jobs
from rxflow.sources.tables import load_tables
from tests.helpers import assert_matches_sql, duck_rows

CASES = [
    (jobs.order_history, reports.ORDER_HISTORY_SQL),
    (jobs.orders_with_items, reports.ORDERS_WITH_ITEMS_SQL),
    (jobs.invoice_history, reports.INVOICE_HISTORY_SQL),
    (jobs.invoice_details, reports.INVOICE_DETAILS_SQL),
    (jobs.pending_orders, reports.PENDING_ORDERS_SQL),
    (jobs.order_stats, reports.ORDER_STATS_SQL),
    (jobs.user_profiles, reports.USER_PROFILES_SQL),
    (jobs.loyalty_balances, reports.LOYALTY_BALANCES_SQL),
    (jobs.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_dashboard_summary_combines_parts(spark, sf_small):
    t = load_tables(spark, sf_small)
    as_of = jobs.DEFAULT_AS_OF
    rows = jobs.dashboard_summary(spark, sf_small).collect()
    kpis = reports.stock_kpis(t).first()
    alerts = reports.top_stock_alerts(t, as_of).orderBy("rank").collect()
    pending = {r.user_id: r.pending_orders for r in reports.pending_orders(t, as_of).collect()}
    users = {r.user_id: r.reward_points for r in t.users.collect()}
    assert len(rows) == len(users)
    for r in rows:
        assert (r.critical_alerts, r.low_stock, r.total_meds) == tuple(kpis)
        assert [a.alert_id for a in r.alerts] == [a.alert_id for a in alerts]
        assert r.pending_orders == pending[r.user_id]
        assert r.points_balance == (users[r.user_id] or 0)


def test_order_documents_round_trip(spark, odd_dir):
    docs = {r.order_id: json.loads(r.document) for r in jobs.export_order_documents(spark, odd_dir).collect()}
    want = duck_rows(
        odd_dir,
        "SELECT o.order_id, list(oi.order_item_id ORDER BY oi.order_item_id) FILTER (WHERE oi.order_item_id IS NOT NULL) "
        "FROM purchase_orders o LEFT JOIN order_items oi ON oi.order_id = o.order_id GROUP BY o.order_id",
    )
    orders = {r[0]: r for r in duck_rows(odd_dir, "SELECT order_id, user_id, pharmacy_id, supplier_id, order_date, total_amount FROM purchase_orders")}
    assert set(docs) == set(orders)
    for order_id, (_, user_id, pharmacy_id, supplier_id, order_date, total) in orders.items():
        d = docs[order_id]
        assert set(d) == {"order_id", "user_id", "pharmacy_id", "supplier_id", "order_date",
                          "total_amount", "item_count", "items"}
        assert d["user_id"] == user_id and d["pharmacy_id"] == pharmacy_id and d["supplier_id"] == supplier_id
        assert d["order_date"] == (order_date.isoformat() if order_date else None)
        assert (d["total_amount"] is None) == (total is None)
        if total is not None:
            assert abs(d["total_amount"] - float(total)) < 1e-9
        assert d["item_count"] == len(d["items"])
    lines = {r[0]: r[1] or [] for r in want}
    for order_id, d in docs.items():
        assert [i["order_item_id"] for i in d["items"]] == lines[order_id]
