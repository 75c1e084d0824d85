"""Jobs that change tables store one version, which reads back as they report it."""

import pytest
from pyspark.sql import functions as F

from rxflow.operators.feeds import normalize_order_lines
from rxflow.plans import jobs
from rxflow.sources import requests
from rxflow.sources.snapshots import SnapshotStore
from rxflow.sources.tables import SCHEMAS, SchemaMismatch, load_tables, read_table
from rxflow.streaming import apply


def total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_booked_orders_take_equal_units_from_stock_and_lots(spark, sf_small, tmp_path):
    rows = jobs.order_effects(spark, sf_small, f"{tmp_path}/orders").cache()
    before, after = load_tables(spark, sf_small), SnapshotStore(spark, f"{tmp_path}/orders", sf_small).tables()
    ordered = total(rows.where("table_name = 'order_items'"), "units")
    assert ordered > 0
    assert total(before.inventory, "current_stock") - total(after.inventory, "current_stock") == ordered
    assert total(before.medicine_batches, "quantity") - total(after.medicine_batches, "quantity") == ordered
    traced = jobs.lot_trace(spark, sf_small)
    assert total(traced, "units") == ordered
    first, last = before.purchase_orders.agg(F.max("order_id")).first()[0], after.purchase_orders.agg(F.max("order_id")).first()[0]
    added = rows.where("table_name = 'purchase_orders'")
    assert sorted(r["row_key"] for r in added.collect()) == list(range(first + 1, last + 1))
    redeemed = total(rows.where("table_name = 'reward_points'"), "units")
    assert total(before.users, "reward_points") - total(after.users, "reward_points") == redeemed


def test_booked_payments_are_final(spark, sf_small, tmp_path):
    rows = jobs.payment_effects(spark, sf_small, f"{tmp_path}/payments").cache()
    before, after = load_tables(spark, sf_small), SnapshotStore(spark, f"{tmp_path}/payments", sf_small).tables()
    new = rows.where("table_name = 'donations'")
    assert new.count() == after.donations.count() - before.donations.count() > 0
    assert new.agg(F.min("row_key")).first()[0] == before.donations.agg(F.max("donation_id")).first()[0] + 1
    again = jobs.payments.settle_payments(after.replace(api_requests=before.api_requests), refuse_donated=False)
    assert again.paid.count() == 0


def test_late_and_repeated_requests_get_one_outcome(spark, sf_small, tmp_path):
    log = read_table(spark, sf_small, "api_requests").where(requests.route_predicate("payment"))
    cuts = log.approxQuantile("seq", [0.33, 0.66], 0.0)
    third = F.when(F.col("seq") <= cuts[0], 2).when(F.col("seq") <= cuts[1], 0).otherwise(1)
    for k in range(3):  # the oldest third comes last, months behind, and one part comes twice
        log.where(third == k).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
    log.where(third == 0).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
    for _ in range(2):
        apply.run_to_end(spark, f"{tmp_path}/log", sf_small, f"{tmp_path}/state", f"{tmp_path}/check", ("payment",), 1)
    found = [r["request_id"] for r in apply.outcomes(spark, f"{tmp_path}/state", "payment").collect()]
    assert sorted(found) == sorted(r["request_id"] for r in log.select("request_id").distinct().collect())


def test_every_part_file_is_checked(spark, sf_small, tmp_path):
    users = read_table(spark, sf_small, "users")
    users.coalesce(1).write.parquet(f"{tmp_path}/users.parquet")
    users.drop("email").coalesce(1).write.mode("append").parquet(f"{tmp_path}/users.parquet")
    with pytest.raises(SchemaMismatch, match="users.email is missing"):
        read_table(spark, str(tmp_path), "users", strict=True)


def made_up_request(spark, body):
    """One invented order request."""
    row = ("r1", 1, None, None, 7, "c", "POST", "/api/orders", "application/json", body)
    return spark.createDataFrame([row], SCHEMAS["api_requests"])


def test_text_after_a_json_object_is_malformed(spark):
    assert requests.parse_requests(made_up_request(spark, '{"a": 1}xyz')).first()["reject_reason"] == "malformed_body"
    for body in ('{"a": 1},{"b": 2}', '{"a": 1}] xyz', '{"a": 1}] {}', "[]", "7", ""):
        assert requests.parse_requests(made_up_request(spark, body)).first()["reject_reason"] == "malformed_body", body
    assert requests.parse_requests(made_up_request(spark, ' {"a": [1, {"b": 2}]} ')).first()["body_ok"]


def test_quantities_beyond_an_integer_are_invalid(spark):
    body = '{"items": [{"id": 5, "quantity": 3000000000}, {"id": 5, "quantity": "0"}, {"id": 5, "Quantity": 2.7}]}'
    rows = normalize_order_lines(made_up_request(spark, body)).orderBy("line_no").collect()
    assert [(r["quantity"], r["reject_reason"]) for r in rows] == [(None, "invalid_quantity"), (1, None), (2, None)]


def test_prices_beyond_their_column_are_invalid(spark):
    body = '{"items": [{"id": 5, "UnitPrice": 123456789012.5}, {"id": 5, "UnitPrice": 0, "unitPrice": "2.345"}, {"id": 5}]}'
    rows = normalize_order_lines(made_up_request(spark, body)).orderBy("line_no").collect()
    assert [(r["unit_price"] and float(r["unit_price"]), r["reject_reason"]) for r in rows] == [(None, "invalid_price"), (2.35, None), (0, None)]
