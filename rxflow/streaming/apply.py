"""Keep the tables current from the live request log, exactly once across restarts.

The log is read as a stream. Redelivered copies are recognised by comparing
their ``request_id`` with those already applied, so a request counts however
late it arrives. Copies share their ``seq``, so a micro-batch only looks among the
outcomes in the ``seq`` ranges of its own requests; Parquet skips the others by its statistics. Each micro-batch applies its orders
and then its payments in ``seq`` order against the state left by earlier
micro-batches, and commits the changed rows plus the outcome rows as one
snapshot version named after the batch id (``rxflow.sources.snapshots``).
Each micro-batch is first staged as Parquet and read back with the caller's
session, so its processing is planned with the caller's settings (adaptive
execution included) rather than the stream's internal ones.

A restarted query re-runs an unfinished batch with the same id and input;
a version that is already complete is skipped, and an incomplete one is
recomputed from the previous complete version, so no order or payment is
ever applied twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.operators.orders import admit_orders, book_orders
from rxflow.operators.payments import book_payments, settle_payments
from rxflow.sources import requests as rq
from rxflow.sources.snapshots import SnapshotStore
from rxflow.sources.tables import SCHEMAS
from rxflow.streaming.bursts import request_stream

# Folder under the state root holding each micro-batch's applied requests.
INPUTS = "_inputs"

# Tables of which a batch changes rows, and tables it only appends to.
ORDER_CHANGES = ("inventory", "medicine_batches", "users", "invoices")
ORDER_APPENDS = ("purchase_orders", "order_items", "reward_points")
PAYMENT_CHANGES = ("invoices", "users")
PAYMENT_APPENDS = ("donations", "reward_points")
SEQ_RANGE = 1 << 17
OUTCOMES = {"order": "order_outcomes", "payment": "payment_outcomes"}
OUTCOME_SCHEMAS = {
    "order": "request_id string, seq bigint, user_id bigint, outcome string, net_total decimal(10,2), "
    "invoice_status string",
    "payment": "request_id string, seq bigint, invoice_id bigint, outcome string, new_status string, "
    "donation_amount decimal(18,2), points_awarded bigint",
}


def version_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def apply_batch(
    spark: SparkSession, store: SnapshotStore, batch: DataFrame, batch_id: int, kinds: tuple[str, ...]
) -> None:
    """Apply one micro-batch of requests and commit its version (skipped if already committed)."""
    version = version_name(batch_id)
    if store.is_complete(version):
        return
    if batch.isEmpty():
        return
    # Stage the batch once as a write-once input of this version and read it back with the
    # caller's session: the admission reads it many times, and the caller's session (not the
    # stream's internal copy) keeps adaptive execution and its partition settings.
    staged = f"{store.root}/{INPUTS}/{version}-{uuid.uuid4().hex}"
    batch.write.mode("errorifexists").parquet(staged)
    batch = spark.read.schema(SCHEMAS["api_requests"]).parquet(staged)
    new = unapplied(spark, store, batch, kinds)
    before = t = store.tables()
    decided: dict[str, DataFrame] = {}
    appends: dict[str, DataFrame] = {}
    changed: set[str] = set()
    if "order" in kinds:
        run = admit_orders(t, new["order"])
        new_rows: dict[str, DataFrame] = {}
        t = book_orders(t, run, new_rows)
        decided[OUTCOMES["order"]] = run.outcomes
        # Orders only add invoices; payments change them too.
        grown = ORDER_APPENDS if "payment" in kinds else (*ORDER_APPENDS, "invoices")
        changed |= set(ORDER_CHANGES) - set(grown)
        appends.update({n: new_rows[n] for n in grown})
    if "payment" in kinds:
        run = settle_payments(t, new["payment"], refuse_donated=False)
        new_rows = {}
        t = book_payments(t, run, new_rows)
        decided[OUTCOMES["payment"]] = run.outcomes
        changed |= set(PAYMENT_CHANGES)
        for n in PAYMENT_APPENDS:
            appends[n] = appends[n].unionByName(new_rows[n]) if n in appends else new_rows[n]
    decided = {n: df.sort("seq") for n, df in decided.items()}
    store.commit(version, decided, appends, {n: (before[n], t[n]) for n in sorted(changed)})


def unapplied(spark: SparkSession, store: SnapshotStore, batch: DataFrame, kinds: tuple[str, ...]) -> dict[str, DataFrame]:
    """Per kind, ``batch`` without the requests of that kind that earlier micro-batches applied.

    Copies within the batch stay: the requests of a kind are picked first and then taken once each, so that
    bodies of other kinds are never sorted for it.
    """
    stored = {kind: paths for kind in kinds if (paths := outcome_paths(store, kind))}
    if not stored:
        return dict.fromkeys(kinds, batch)
    near = near_seqs(batch)
    new = dict.fromkeys(kinds, batch)
    for kind, paths in stored.items():
        applied = spark.read.schema(OUTCOME_SCHEMAS[kind]).parquet(*paths).filter(near)
        new[kind] = batch.join(applied.select("request_id"), "request_id", "left_anti").select(*batch.columns)
    return new


def near_seqs(batch: DataFrame) -> Column:
    """Whether a ``seq`` lies in a range that the requests of ``batch`` have; neighbouring ranges count as one."""
    numbers = sorted(r[0] for r in batch.select(F.floor(F.col("seq") / SEQ_RANGE)).distinct().collect())
    spans: list[list[int]] = []
    for n in numbers:
        if spans and spans[-1][1] == n:
            spans[-1][1] = n + 1
        else:
            spans.append([n, n + 1])
    within = [(F.col("seq") >= a * SEQ_RANGE) & (F.col("seq") < b * SEQ_RANGE) for a, b in spans]
    return reduce(lambda x, y: x | y, within)


def start_request_stream(
    spark: SparkSession,
    source: str,
    base_folder: str,
    root: str,
    checkpoint: str,
    kinds: tuple[str, ...] = ("order", "payment"),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream that applies ``kinds`` of requests into the snapshot store at ``root``."""
    store = SnapshotStore(spark, root, base_folder)
    cond = reduce(lambda a, b: a | b, (rq.route_predicate(k) for k in kinds))
    requests = (
        request_stream(spark, source, max_files_per_trigger)
        .filter(cond)
    )
    writer = (
        requests.writeStream.foreachBatch(lambda df, batch_id: apply_batch(spark, store, df, batch_id, kinds))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def outcome_paths(store: SnapshotStore, kind: str) -> list[str]:
    """Where the complete versions hold the outcomes of ``kind``."""
    name = OUTCOMES[kind]
    return [f"{store.root}/{v}/{store.attempt(v)}/{name}" for v in store.versions() if name in store.tables_in(v)]


def outcomes(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """All outcome rows of ``kind`` committed so far, across versions."""
    paths = outcome_paths(SnapshotStore(spark, root), kind)
    schema = OUTCOME_SCHEMAS[kind]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def run_to_end(
    spark: SparkSession,
    source: str,
    base_folder: str,
    root: str,
    checkpoint: str,
    kinds: tuple[str, ...],
    max_files_per_trigger: int | None = None,
) -> None:
    query = start_request_stream(
        spark, source, base_folder, root, checkpoint, kinds, max_files_per_trigger, available_now=True
    )
    query.awaitTermination()


def order_outcome_columns(df: DataFrame) -> DataFrame:
    return df.select("request_id", "seq", "user_id", "outcome", "net_total", "invoice_status")


def payment_outcome_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "request_id", "seq", "invoice_id", "outcome", "new_status", "donation_amount",
        F.col("points_awarded").cast("bigint").alias("points_awarded"),
    )
