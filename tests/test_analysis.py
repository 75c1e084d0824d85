"""Planning and audit reports against SQL and a walk over the lots."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rxflow.operators import analysis
from rxflow.operators.prefix import running_min
from rxflow.plans import jobs
from tests.helpers import assert_matches_sql, duck_rows

AS_OF = dt.date(2026, 7, 1)


@pytest.mark.parametrize("folder", ["sf_small", "sf_medium", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.sales_report, analysis.SALES_REPORT_SQL),
        (jobs.restock_plan, analysis.RESTOCK_PLAN_SQL),
        (jobs.settlement_audit, analysis.SETTLEMENT_AUDIT_SQL),
    ],
)
def test_equals_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_expiry_risk_equals_using_up_lots_one_by_one(spark, sf_medium):
    sold = dict(duck_rows(sf_medium, """
        SELECT medicine_id, sum(quantity) FROM order_items JOIN purchase_orders USING (order_id)
        WHERE quantity > 0 AND order_date >= DATE '2026-07-01' - 90 AND order_date < DATE '2026-07-01' GROUP BY 1"""))
    lots = defaultdict(list)
    for medicine, expiry, batch, quantity in duck_rows(sf_medium, """
        SELECT medicine_id, expiry_date, batch_id, quantity FROM medicine_batches
        WHERE quantity > 0 AND medicine_id IS NOT NULL"""):
        lots[medicine].append((expiry or dt.date.min, batch, quantity))
    want = {}
    for medicine, own in lots.items():
        gone = sum(q for expiry, _, q in own if expiry == dt.date.min)
        for expiry, batch, quantity in sorted(x for x in own if x[0] != dt.date.min):
            room = int(sold.get(medicine, 0)) * max(0, (expiry - AS_OF).days) // 90
            after = max(gone, min(gone + quantity, room))
            if gone + quantity > after:
                want[batch] = gone + quantity - after
            gone = after
    got = {r["batch_id"]: r["wasted"] for r in jobs.expiry_risk(spark, sf_medium).collect()}
    assert got == want and want


def test_running_minimum_carries_over_chunks(spark):
    rows = [(key, at, (at * 7919 + key) % 101 if at % 5 else None) for key in range(3) for at in range(60)]
    df = spark.createDataFrame(rows, "key int, at int, v int")
    got = running_min(df, ["key"], ["at"], F.floor(F.col("at") / 7), "least", F.col("v")).collect()
    want = {(key, at): min((v for k, a, v in rows if k == key and a < at and v is not None), default=None) for key, at, _ in rows}
    assert {(r["key"], r["at"]): r["least"] for r in got} == want
