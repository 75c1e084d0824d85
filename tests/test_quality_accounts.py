"""Data-quality checks and account operators against reference SQL."""

import pytest

from rxflow.operators import quality
from rxflow.plans import jobs
from rxflow.sources.tables import SchemaMismatch, load_tables


def test_profile_counts(spark, odd_dir):
    rows = jobs.load_tables_profile(spark, odd_dir).collect()
    t = load_tables(spark, odd_dir)
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert len(by_table) == 12
    inv = {r.column_name: r for r in by_table["inventory"]}
    assert inv["current_stock"].data_type == "int"
    assert inv["medicine_id"].data_type == "bigint"
    assert {r.data_type for r in by_table["purchase_orders"]} >= {"decimal(10,2)", "date"}
    assert inv["status"].row_count == t.inventory.count()
    assert inv["status"].null_count == t.inventory.filter("status is null").count()


def test_strict_read_rejects_retyped_column(spark, tmp_path):
    # Made-up table for the test: stored with a wrong type, it must fail the typed read.
    spark.createDataFrame([("x", 1)], "company_id string, name int").write.parquet(
        str(tmp_path / "companies.parquet")
    )
    with pytest.raises(SchemaMismatch):
        load_tables(spark, str(tmp_path), strict=True).companies
