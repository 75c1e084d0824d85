"""Versioned snapshots: all-or-nothing visibility and idempotent re-commits."""

import os
import tempfile

from pyspark.sql import functions as F

from rxflow.plans import jobs
from rxflow.sources import snapshots
from rxflow.sources.snapshots import MARKER, SnapshotStore
from rxflow.sources.tables import DERIVED_SCHEMAS, SCHEMAS, STATE_TABLES, load_tables


def test_incomplete_version_is_invisible_and_recommit_is_noop(spark, sf_small):
    root = tempfile.mkdtemp(prefix="rxflow-snap-")
    store = SnapshotStore(spark, root, sf_small)
    t = load_tables(spark, sf_small)
    assert store.commit("000001", {"inventory": t.inventory.limit(3)})
    # A version whose marker was never written (a crash mid-write) is ignored by readers.
    t.inventory.limit(1).write.parquet(os.path.join(root, "000002", "inventory"))
    assert store.versions() == ["000001"]
    assert store.read("inventory").count() == 3
    assert store.read("users").count() == t.users.count()
    assert not store.commit("000001", {"inventory": t.inventory})
    assert store.read("inventory").count() == 3
    assert store.commit("000002", {"inventory": t.inventory.limit(2)})
    assert any(f.startswith(MARKER + "-") for f in os.listdir(os.path.join(root, "000002")))
    assert store.read("inventory").count() == 2
    assert store.read("inventory", upto="000001").count() == 3


def test_write_snapshot_counts_and_rerun(spark, sf_small):
    root = tempfile.mkdtemp(prefix="rxflow-snap-")
    t = load_tables(spark, sf_small)
    first = {r.table_name: r.row_count for r in jobs.write_snapshot(spark, sf_small, "v1", root).collect()}
    assert first == {n: t[n].count() for n in STATE_TABLES}
    again = {r.table_name: r.row_count for r in jobs.write_snapshot(spark, sf_small, "v1", root).collect()}
    assert again == first
    assert SnapshotStore(spark, root).versions() == ["v1"]


def test_appended_rows_union_onto_latest_full_copy(spark, sf_small):
    root = tempfile.mkdtemp(prefix="rxflow-snap-")
    store = SnapshotStore(spark, root, sf_small)
    t = load_tables(spark, sf_small)
    base = t.invoices.count()
    store.commit("000001", {}, {"invoices": t.invoices.limit(2)})
    store.commit("000002", {}, {"invoices": t.invoices.limit(3)})
    assert store.read("invoices").count() == base + 5
    assert store.read("invoices", upto="000001").count() == base + 2
    store.commit("000003", {"invoices": t.invoices.limit(1)})
    store.commit("000004", {}, {"invoices": t.invoices.limit(4)})
    assert store.read("invoices").count() == 1 + 4


def test_changed_rows_replace_older_ones(spark, sf_small, monkeypatch):
    monkeypatch.setattr(snapshots, "FULL_COPY_EVERY", 2)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="rxflow-snap-"), sf_small)
    users = store.read("users")
    first = users.agg(F.min("user_id")).first()[0]
    for k in range(4):  # the third time, the whole table is written
        old = store.read("users")
        points = F.when(F.col("user_id") == first, F.lit(-1 - k)).otherwise(F.col("reward_points")).cast("bigint")
        new = old.withColumn("reward_points", points).unionByName(users.limit(1).withColumn("user_id", F.lit(10**9 + k).cast("bigint")))
        store.commit(f"{k}", {}, changes={"users": (old, new)})
        full, _, changed = store.table_locations("users")
        assert (full is not None, len(changed)) == [(False, 1), (False, 2), (True, 0), (True, 1)][k]
        if changed:
            assert spark.read.parquet(changed[-1]).count() == 2
        now = store.read("users")
        assert now.count() == users.count() + k + 1
        assert now.where(F.col("user_id") == first).first()["reward_points"] == -1 - k


def test_stored_rows_are_not_computed_again(spark, sf_small, tmp_path):
    donation = spark.range(3).selectExpr("id + 1000 as donation_id", "id as invoice_id")
    kinds = SCHEMAS | DERIVED_SCHEMAS
    columns = [F.expr(f.name if f.name in donation.columns else "null").cast(f.dataType).alias(f.name) for f in kinds["donations"]]
    added = {"donations": donation.select(*columns)}
    after = jobs._store_changes(spark, sf_small, str(tmp_path), "gifts", {}, added)
    assert added["donations"].inputFiles()
    assert sorted(r.donation_id for r in added["donations"].collect()) == [1000, 1001, 1002]
    assert after.donations.filter("donation_id in (1000, 1001, 1002)").count() >= 3
