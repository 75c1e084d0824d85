"""Catalog, stock and offer reports against reference SQL over the same tables."""

import pytest

from rxflow.operators import catalog, offers, stock
from rxflow.plans import jobs
from tests.helpers import assert_matches_sql

CASES = [
    (jobs.medicine_catalog, catalog.MEDICINE_CATALOG_SQL),
    (jobs.medicines_by_supplier, catalog.MEDICINES_BY_SUPPLIER_SQL),
    (jobs.medicine_details, catalog.MEDICINE_DETAILS_SQL),
    (jobs.inventory_report, catalog.INVENTORY_REPORT_SQL),
    (jobs.directory, catalog.DIRECTORY_SQL),
    (jobs.special_offers, offers.SPECIAL_OFFERS_SQL),
    (jobs.special_offer_terms, offers.SPECIAL_OFFER_TERMS_SQL),
    (jobs.classify_stock, stock.CLASSIFY_STOCK_SQL),
    (jobs.low_batch_alerts, stock.LOW_BATCH_ALERTS_SQL),
    (jobs.stock_kpis, stock.STOCK_KPIS_SQL),
    (jobs.top_stock_alerts, stock.TOP_STOCK_ALERTS_SQL),
    (jobs.next_expiring_batch, stock.NEXT_EXPIRING_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_low_batch_alert_log_equals_sql(spark, sf_medium):
    assert_matches_sql(jobs.low_batch_alert_log(spark, sf_medium), sf_medium, stock.LOW_BATCH_ALERT_LOG_SQL)


def test_low_batch_alerts_append_with_fresh_ids(spark, sf_small):
    from rxflow.sources.tables import load_tables

    t = load_tables(spark, sf_small)
    alerts = stock.low_batch_alerts(t, jobs.DEFAULT_AS_OF)
    once = stock.append_low_batch_alerts(t.medicine_alerts, alerts)
    twice = stock.append_low_batch_alerts(once, alerts)
    n = alerts.count()
    stored = [r.alert_id for r in t.medicine_alerts.collect()]
    start = max(stored) + 1
    ids = sorted(r.alert_id for r in twice.collect())
    assert ids == sorted(stored) + list(range(start, start + 2 * n))
    first = {r.alert_id: r.medicine_id for r in once.collect()}
    by_batch = sorted(alerts.collect(), key=lambda r: r.batch_id)
    assert [first[i + start] for i in range(n)] == [r.medicine_id for r in by_batch]
