"""Admission and lot allocation where most rows belong to one medicine (all rows are made up)."""

import random

import pytest

from rxflow.operators.allocation import allocate, demand_intervals, fefo_lots, lot_chunk
from rxflow.sources.tables import SCHEMAS


def test_lots_without_expiry_are_split_and_demand_beyond_supply_is_short(spark):
    lots = spark.createDataFrame(
        [(b, 7, 1, None, None, None, 3, 100) for b in range(1, 41)], SCHEMAS["medicine_batches"]
    )
    assert lots.select(lot_chunk(lot_range=8).alias("c")).distinct().count() == 6
    lines = spark.createDataFrame(
        [(1, 1, 7, 50), (2, 1, 7, 0), (3, 1, 7, 2_000_000_000), (4, 1, 7, 5), (5, 1, 8, 4)],
        "seq bigint, line_no int, medicine_id bigint, quantity int",
    )
    got = {(r.seq, r.batch_id): r.units for r in allocate(fefo_lots(lots, lot_range=8), demand_intervals(lines)).collect()}
    want = {(1, b): 3 for b in range(1, 17)} | {(1, 17): 2, (3, 17): 1} | {(3, b): 3 for b in range(18, 41)}
    assert got == want | {(3, None): 2_000_000_000 - 70, (4, None): 5, (5, None): 4}
