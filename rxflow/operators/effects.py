"""What booking orders or payments adds and changes, as one list of rows over all tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.sources.tables import Tables

ORDER_EFFECTS = (
    "table_name string, row_key bigint, order_id bigint, user_id bigint, pharmacy_id bigint, supplier_id bigint, "
    "medicine_id bigint, units bigint, total_quantity int, amount decimal(10,2), status string, booked_on date"
)
PAYMENT_EFFECTS = (
    "table_name string, row_key bigint, invoice_id bigint, order_id bigint, user_id bigint, points bigint, "
    "amount decimal(18,2), status string, entered_at timestamp"
)


def _rows(layout: str, table: str, df: DataFrame, **columns: str) -> DataFrame:
    """`df` in the `layout`: each named column from an expression, the others null."""
    columns["table_name"] = f"'{table}'"
    fields = [f.strip().split(" ") for f in layout.replace("(10,2)", "(10;2)").replace("(18,2)", "(18;2)").split(",")]
    return df.select(*[F.expr(columns.get(name, "null")).cast(kind.replace(";", ",")).alias(name) for name, kind in fields])


def changed_rows(new: DataFrame, old: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of `new` that differ from `old` in one of `columns`, nulls counting as values."""
    before = old.select(key, *[F.col(c).alias(f"old_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in columns])
    return new.join(before, key).where(~same)


def order_effects(before: Tables, after: Tables, added: dict[str, DataFrame]) -> DataFrame:
    """Rows that booking orders added (`added`, by table) and changed."""
    rows = lambda table, df, **columns: _rows(ORDER_EFFECTS, table, df, **columns)
    day = "to_date(convert_timezone('UTC', transaction_date))"
    parts = [
        rows(
            "purchase_orders", added["purchase_orders"], row_key="order_id", order_id="order_id", user_id="user_id",
            pharmacy_id="pharmacy_id", supplier_id="supplier_id", amount="total_amount", booked_on="order_date",
        ),
        rows(
            "order_items", added["order_items"], row_key="order_item_id", order_id="order_id",
            medicine_id="medicine_id", units="quantity", amount="unit_price",
        ),
        rows(
            "invoices", added["invoices"], row_key="invoice_id", order_id="order_id", amount="total_amount",
            status="payment_status", booked_on="invoice_date",
        ),
        rows(
            "reward_points", added["reward_points"], row_key="reward_point_id", user_id="user_id",
            order_id="order_id", units="points_redeemed", booked_on=day,
        ),
        rows(
            "inventory",
            changed_rows(after.inventory, before.inventory, "medicine_id", ["current_stock", "total_quantity", "status"]),
            row_key="medicine_id", medicine_id="medicine_id", units="current_stock", total_quantity="total_quantity",
            status="status",
        ),
        rows(
            "medicine_batches", changed_rows(after.medicine_batches, before.medicine_batches, "batch_id", ["quantity"]),
            row_key="batch_id", medicine_id="medicine_id", units="quantity",
        ),
        rows(
            "users", changed_rows(after.users, before.users, "user_id", ["reward_points"]),
            row_key="user_id", user_id="user_id", units="reward_points",
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def payment_effects(before: Tables, after: Tables, added: dict[str, DataFrame]) -> DataFrame:
    """Rows that booking payments added (`added`, by table) and changed; a payer counts even without new points."""
    rows = lambda table, df, **columns: _rows(PAYMENT_EFFECTS, table, df, **columns)
    payers = added["reward_points"].select("user_id").distinct()
    parts = [
        rows(
            "invoices", changed_rows(after.invoices, before.invoices, "invoice_id", ["payment_status"]),
            row_key="invoice_id", order_id="order_id", status="payment_status",
        ),
        rows(
            "users", after.users.join(payers, "user_id", "left_semi"), row_key="user_id", points="reward_points",
        ),
        rows(
            "donations", added["donations"], row_key="donation_id", invoice_id="invoice_id", amount="donation_amount",
            entered_at="donation_date",
        ),
        rows(
            "reward_points", added["reward_points"], row_key="reward_point_id", user_id="user_id", order_id="order_id",
            points="points_earned", entered_at="transaction_date",
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def _changes(layout_keys: list[str], before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of `after` that are new or differ from `before`, and the keys of those that are gone, with the `change`."""
    others = [c for c in after.columns if c not in layout_keys]
    row = lambda df, name: df.select(*layout_keys, F.struct(*others).alias(name))
    both = row(before, "_old").join(row(after, "_new"), layout_keys, "full_outer")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return both.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(*layout_keys, "_new.*", change.alias("change"))


CATALOG_EFFECTS = (
    "table_name string, row_key bigint, supplier_id bigint, change string, name string, stock int, status string, "
    "price decimal(10,2)"
)


def catalog_effects(before: Tables, after: Tables, dropped: DataFrame) -> DataFrame:
    """Rows that stock and catalog requests added, changed or removed, those of `dropped` medicines included."""
    rows = lambda table, df, **columns: _rows(CATALOG_EFFECTS, table, df, change="change", **columns)
    gone = lambda table: before[table].join(dropped, "medicine_id", "left_semi").withColumn("change", F.lit("removed"))
    parts = [
        rows("medicines", _changes(["id"], before.medicines, after.medicines), row_key="id", name="name", price="price"),
        rows(
            "inventory", _changes(["medicine_id"], before.inventory, after.inventory), row_key="medicine_id",
            supplier_id="supplier_id", name="medicine_name", stock="current_stock", status="status",
        ),
        rows(
            "medicine_suppliers", _changes(["medicine_id", "supplier_id"], before.medicine_suppliers, after.medicine_suppliers),
            row_key="medicine_id", supplier_id="supplier_id", price="supply_price",
        ),
        rows("order_items", gone("order_items"), row_key="order_item_id"),
        rows("medicine_batches", gone("medicine_batches"), row_key="batch_id"),
        rows("medicine_alerts", gone("medicine_alerts"), row_key="alert_id"),
    ]
    return reduce(DataFrame.unionByName, parts)
