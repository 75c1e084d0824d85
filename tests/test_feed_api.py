"""Typed per-kind feeds, quarantine, re-banding and document files."""

import json
import os
import tempfile
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from rxflow.operators import reports, stock
from rxflow.sources import requests as rq
from rxflow.sources.tables import load_tables


def test_kind_feed_and_quarantine_partition_the_log(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    parsed = rq.parse_requests(t.api_requests)
    payments = rq.kind_feed(t.api_requests, "payment")
    assert payments.columns == ["request_id", "seq", "ts", "user_id", "target_id", "paymentStatus", "paymentMethod", "unreadable"]
    ok = parsed.filter("kind = 'payment' and body_ok").count()
    assert payments.count() == ok
    bad = rq.quarantine(t.api_requests)
    assert bad.count() == parsed.filter("not body_ok").count()
    assert {r.reject_reason for r in bad.collect()} <= {"missing_body", "malformed_body"}


def test_feed_columns_have_types_and_list_what_they_cannot_hold(spark, odd_dir):
    # Made-up request bodies.
    bodies = [
        {"MedicineID": 7, "CurrentStock": "12", "Price": 3.5, "ExpiryDate": "2027-01-31", "Category": "x"},
        {"MedicineID": "seven", "CurrentStock": 1.5, "Price": "free", "ExpiryDate": "soon", "SupplierID": ""},
    ]
    log = load_tables(spark, odd_dir).api_requests
    row = log.where("path = '/api/inventory' and method = 'POST'").limit(1)
    body = F.element_at(F.array(*[F.lit(json.dumps(b)) for b in bodies]), F.col("k").cast("int") + 1)
    made = row.crossJoin(spark.range(2).withColumnRenamed("id", "k")).withColumns(
        {"body": body, "content_type": F.lit("application/json"), "request_id": F.col("k").cast(log.schema["request_id"].dataType)}
    )
    good, bad = rq.kind_feed(made.select(log.columns), "inventory_upsert").orderBy("request_id").collect()
    assert (good.MedicineID, good.CurrentStock, good.Price, good.ExpiryDate) == (7, 12, Decimal("3.5"), date(2027, 1, 31))
    assert good.Category == "x" and good.unreadable == []
    assert (bad.MedicineID, bad.CurrentStock, bad.Price, bad.ExpiryDate, bad.SupplierID) == (None,) * 5
    assert {(u.field, u.value, u.reason) for u in bad.unreadable} == {
        ("MedicineID", "seven", "not_an_integer"),
        ("CurrentStock", "1.5", "not_an_integer"),
        ("Price", "free", "not_a_number"),
        ("ExpiryDate", "soon", "not_a_date"),
    }


def test_reband_inventory(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    rebanded = stock.reband_inventory(t.inventory)
    bands = {r.medicine_id: r.band for r in stock.classify_stock(t).collect()}
    assert {r.medicine_id: r.status for r in rebanded.collect()} == bands


def test_order_documents_written_as_json_lines(spark, sf_small):
    t = load_tables(spark, sf_small)
    out = os.path.join(tempfile.mkdtemp(prefix="rxflow-docs-"), "docs")
    reports.write_order_documents(reports.order_documents(t), out)
    lines = [json.loads(x) for f in os.listdir(out) if f.startswith("part-") for x in open(os.path.join(out, f))]
    assert len(lines) == t.purchase_orders.count()
    assert all("items" in d and "order_id" in d for d in lines)
