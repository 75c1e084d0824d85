"""JSON export keeps null fields and nested values and reads back unchanged."""

import json
import os
import tempfile

from rxflow.operators import reports
from rxflow.sources.export import as_json, export_json
from rxflow.sources.tables import load_tables


def test_export_round_trip(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    df = reports.orders_with_items(t)
    out = os.path.join(tempfile.mkdtemp(prefix="rxflow-export-"), "orders")
    export_json(df, out)
    back = spark.read.schema(df.schema).json(out)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    line = next(
        json.loads(x)
        for f in sorted(os.listdir(out)) if f.endswith(".json")
        for x in open(os.path.join(out, f))
    )
    assert set(line) == set(df.columns)


def test_as_json_keeps_nulls(spark):
    row = spark.createDataFrame([(1, None)], "a int, b string").select(as_json("a", "b").alias("j")).first()
    assert json.loads(row.j) == {"a": 1, "b": None}
