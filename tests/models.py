"""Plain-Python serial models of the sequential operators, used as test oracles."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pandas as pd

from tests.test_feeds import _text, parse_body, requests_of, truthy, number


def table(folder, name):
    df = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    return [r._asdict() for r in df.astype(object).where(df.notna(), None).itertuples(index=False)]


def order_items(fields):
    if fields is None or fields.get("items") is None:
        return None
    try:
        items = json.loads(fields["items"])
    except ValueError:
        return None
    if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
        return None
    out = []
    for pos, item in enumerate(items, 1):
        item = {k: _text(v) for k, v in item.items()}
        mid = truthy(item.get("MedicineID"), "int") or truthy(item.get("id"), "int")
        qty = truthy(item.get("Quantity"), "int") or truthy(item.get("quantity"), "int") or 1
        price = truthy(item.get("UnitPrice"), "dec") or truthy(item.get("unitPrice"), "dec") or Decimal("0.00")
        out.append((pos, mid, qty, price))
    return out


def fefo_lots(folder):
    lots = {}
    for b in table(folder, "medicine_batches"):
        if b["medicine_id"] is not None and b["quantity"] is not None and b["quantity"] > 0:
            lots.setdefault(b["medicine_id"], []).append(b)
    for m in lots:
        lots[m].sort(key=lambda b: (b["expiry_date"] is not None, b["expiry_date"] or 0, b["batch_id"]))
        lots[m] = [[b["batch_id"], int(b["quantity"])] for b in lots[m]]
    return lots


def serial_orders(folder):
    users = {u["user_id"]: u for u in table(folder, "users")}
    points = {k: (u["reward_points"] or 0) for k, u in users.items()}
    pharmacies = {p["id"] for p in table(folder, "pharmacies")}
    suppliers = {s["supplier_id"] for s in table(folder, "suppliers")}
    stock = {i["medicine_id"]: (i["current_stock"] or 0) for i in table(folder, "inventory")}
    lots = fefo_lots(folder)
    left = {m: sum(q for _, q in v) for m, v in lots.items()}
    reqs = sorted(requests_of(folder, "POST", "/api/orders"), key=lambda r: r["seq"])
    out = {}
    for r in reqs:
        f = parse_body(r["content_type"], r["body"])
        items = order_items(f)
        g = (f or {}).get
        total = number(g("TotalAmount"), "dec")
        redeemed = number(g("redeemedPoints"), "int")
        redeemed = redeemed if redeemed and redeemed > 0 else None
        pharmacy = truthy(g("PharmacyID"), "int")
        supplier = truthy(g("SupplierID"), "int")
        uid = r["user_id"]
        per_med = {}
        for _, mid, qty, _ in items or []:
            per_med[mid] = per_med.get(mid, 0) + qty
        if uid not in users:
            outcome = "unknown_user"
        elif not items:
            outcome = "empty_order"
        elif any(q < 0 for _, _, q, _ in items):
            outcome = "invalid_quantity"
        elif total is None:
            outcome = "missing_total"
        elif redeemed and points.get(uid, 0) < redeemed:
            outcome = "insufficient_points"
        elif any(m not in stock for m in per_med):
            outcome = "not_in_inventory"
        elif any(q > stock[m] for m, q in per_med.items()):
            outcome = "insufficient_stock"
        elif pharmacy is not None and pharmacy not in pharmacies:
            outcome = "unknown_pharmacy"
        elif supplier is not None and supplier not in suppliers:
            outcome = "unknown_supplier"
        elif any(q > left.get(m, 0) for m, q in per_med.items()):
            outcome = "insufficient_batch_stock"
        else:
            outcome = "accepted"
        net = status = None
        if outcome == "accepted":
            for m, q in per_med.items():
                stock[m] -= q
                left[m] -= q
            if redeemed:
                points[uid] -= redeemed
            net = max(Decimal("0.00"), total - (redeemed or 0))
            status = "Paid" if net == 0 else "Pending"
        out[r["request_id"]] = (r["seq"], uid, outcome, net, status)
    return out


def serial_fefo(folder):
    lots = fefo_lots(folder)
    reqs = sorted(requests_of(folder, "POST", "/api/orders"), key=lambda r: r["seq"])
    out = set()
    for r in reqs:
        items = order_items(parse_body(r["content_type"], r["body"]))
        for line_no, mid, qty, _ in items or []:
            if qty < 0 or mid is None:
                continue
            need = qty
            for lot in lots.get(mid, []):
                if need == 0:
                    break
                take = min(need, lot[1])
                if take > 0:
                    out.add((r["request_id"], line_no, mid, lot[0], take))
                    lot[1] -= take
                    need -= take
            if need > 0:
                out.add((r["request_id"], line_no, mid, None, need))
    return out


def serial_payments(folder):
    from decimal import ROUND_HALF_UP
    import math

    orders = {o["order_id"]: o for o in table(folder, "purchase_orders")}
    invoices = {i["invoice_id"]: dict(i) for i in table(folder, "invoices")}
    out = {}
    reqs = sorted(requests_of(folder, "PUT", "/api/invoices/[0-9]+/payment"), key=lambda r: r["seq"])
    for r in reqs:
        inv_id = int(r["path"].split("/")[3])
        f = parse_body(r["content_type"], r["body"])
        inv = invoices.get(inv_id)
        order = orders.get(inv["order_id"]) if inv and inv["order_id"] is not None else None
        row = (r["seq"], inv_id)
        if f is None:
            out[r["request_id"]] = row + ("malformed", None, None, None)
            continue
        if order is None or order["user_id"] is None or order["user_id"] != r["user_id"]:
            out[r["request_id"]] = row + ("not_found", None, None, None)
            continue
        new = f.get("paymentStatus") or "Paid"
        cur = inv["payment_status"]
        if cur == "Paid":
            out[r["request_id"]] = row + (("unchanged" if new == "Paid" else "rejected_final"), "Paid", None, None)
        elif new == "Paid":
            inv["payment_status"] = "Paid"
            total = inv["total_amount"]
            don = (total * Decimal("0.025")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            out[r["request_id"]] = row + ("paid", "Paid", don, math.floor(total))
        else:
            inv["payment_status"] = new
            out[r["request_id"]] = row + ("status_set", new, None, None)
    return out


EMAIL = __import__("re").compile(
    r"[^\s   -     　﻿@]+@"
    r"[^\s   -     　﻿@]+\."
    r"[^\s   -     　﻿@]+"
)


def fold(v):
    return None if v is None else v.rstrip(" ").lower()


def serial_registrations(folder):
    keys = set()
    for u in table(folder, "users"):
        keys.update(k for k in (fold(u["username"]), fold(u["email"])) if k is not None)
    pharmacy = {fold(p["email"]) for p in table(folder, "pharmacies") if p["email"] is not None}
    out = {}
    for r in sorted(requests_of(folder, "POST", "/auth/register"), key=lambda r: r["seq"]):
        f = parse_body(r["content_type"], r["body"])
        g = (f or {}).get
        u, e = g("username"), g("email")
        if f is None:
            o = "malformed"
        elif not u or not e:
            o = "missing_field"
        elif not EMAIL.fullmatch(e):
            o = "invalid_email"
        elif fold(u) in keys or fold(e) in keys:
            o = "user_exists"
        elif fold(e) in pharmacy:
            o = "pharmacy_exists"
        else:
            o = "registered"
            keys.update((fold(u), fold(e)))
            pharmacy.add(fold(e))
        out[r["request_id"]] = (r["seq"], u, o)
    return out


def serial_profiles(folder):
    import re
    users = {u["user_id"]: dict(u) for u in table(folder, "users")}
    pharm = {}
    for p in table(folder, "pharmacies"):
        if p["email"] is not None:
            pharm[fold(p["email"])] = pharm.get(fold(p["email"]), 0) + 1
    out = {}
    for r in sorted(requests_of(folder, "PUT", "/api/profile"), key=lambda r: r["seq"]):
        u = users.get(r["user_id"])
        f = parse_body(r["content_type"], r["body"])
        if u is None:
            out[r["request_id"]] = (r["seq"], r["user_id"], "unknown_user", None, None)
            continue
        if f is None:
            out[r["request_id"]] = (r["seq"], r["user_id"], "malformed", u["email"], u["full_name"])
            continue
        if f.get("fullName"):
            u["full_name"] = f["fullName"]
        if f.get("email"):
            u["email"] = f["email"]
        o = "updated" if u["email"] is not None and pharm.get(fold(u["email"])) else "pharmacy_not_found"
        out[r["request_id"]] = (r["seq"], r["user_id"], o, u["email"], u["full_name"])
    return out


def serial_check_stock(folder):
    stock = {i["medicine_id"]: i["current_stock"] for i in table(folder, "inventory")}
    out = {}
    for r in requests_of(folder, "POST", "/api/orders"):
        items = order_items(parse_body(r["content_type"], r["body"]))
        if not items:
            continue
        per_med, first = {}, {}
        for line_no, mid, qty, _ in items:
            per_med[mid] = per_med.get(mid, 0) + qty
            first.setdefault(mid, line_no)
        result = ("ok", None, None, None)
        for mid in sorted(per_med, key=lambda m: first[m]):
            if mid not in stock:
                result = ("not_in_inventory", mid, per_med[mid], 0)
                break
            if per_med[mid] > (stock[mid] or 0):
                result = ("insufficient_stock", mid, per_med[mid], stock[mid] or 0)
                break
        out[r["request_id"]] = result
    return out


def _band(stock):
    if stock is None or stock <= 0:
        return "out-of-stock"
    return "critical" if stock <= 20 else "low" if stock <= 40 else "normal"


def _inventory_requests(folder, method, pattern):
    from tests.test_feeds import blank, iso, leading_decimal, leading_int

    admins = {u["user_id"] for u in table(folder, "users") if u["role"] == "admin"}
    out = []
    for r in sorted(requests_of(folder, method, pattern), key=lambda r: r["seq"]):
        if r["user_id"] not in admins:
            continue
        f = parse_body(r["content_type"], r["body"])
        if f is None:
            continue
        g = f.get
        stock_text = g("CurrentStock")
        stock = 0 if blank(stock_text) else leading_int(stock_text)
        if stock is None or (method == "POST" and blank(g("MedicineName"))):
            continue
        sup = None if blank(g("SupplierID")) else number(g("SupplierID"), "int")
        price = leading_decimal(g("Price"))
        out.append(dict(
            seq=r["seq"], path=r["path"], mid=truthy(g("MedicineID"), "int"), name=g("MedicineName"),
            category=g("Category"), stock=stock, expiry=iso(g("ExpiryDate")), supplier=sup or None,
            price=price if price is not None else Decimal("0.00"),
        ))
    return out


def serial_upserts(folder):
    from tests.test_feeds import blank

    inv = {i["medicine_id"]: i for i in table(folder, "inventory")}
    meds = {m["id"] for m in table(folder, "medicines")}
    companies = [c["company_id"] for c in table(folder, "companies")]
    company = min(companies) if companies else 1
    reqs = _inventory_requests(folder, "POST", "/api/inventory")
    top = max([*inv, *meds, *[q["mid"] for q in reqs if q["mid"]]] or [0])
    stubs, links = {}, {}
    for q in reqs:
        if q["mid"] is None:
            top += 1
            q["mid"] = top
        inv[q["mid"]] = dict(
            medicine_id=q["mid"], medicine_name=q["name"],
            category="General" if blank(q["category"]) else q["category"],
            current_stock=q["stock"], expiry_date=q["expiry"], status=_band(q["stock"]),
            total_quantity=q["stock"], supplier_id=q["supplier"],
        )
        if q["mid"] not in meds and q["mid"] not in stubs:
            stubs[q["mid"]] = (q["mid"], q["name"], "Inventory item: " + q["name"], company, q["price"], None, None)
        if q["supplier"]:
            links[(q["mid"], q["supplier"])] = q["price"]
    cols = ("medicine_id", "medicine_name", "category", "current_stock", "expiry_date", "status",
            "total_quantity", "supplier_id")
    return {tuple(v[c] for c in cols) for v in inv.values()}, set(stubs.values()), links


def serial_updates(folder):
    from tests.test_feeds import blank

    inv = {i["medicine_id"]: i for i in table(folder, "inventory")}
    links = {}
    for q in _inventory_requests(folder, "PUT", "/api/inventory/[0-9]+"):
        mid = int(q["path"].rsplit("/", 1)[1])
        if mid in inv:
            inv[mid] = dict(
                medicine_id=mid, medicine_name=None if blank(q["name"]) else q["name"],
                category=None if blank(q["category"]) else q["category"],
                current_stock=q["stock"], expiry_date=q["expiry"], status=_band(q["stock"]),
                total_quantity=q["stock"], supplier_id=q["supplier"],
            )
        if q["supplier"]:
            links[(mid, q["supplier"])] = q["price"]
    cols = ("medicine_id", "medicine_name", "category", "current_stock", "expiry_date", "status",
            "total_quantity", "supplier_id")
    return {tuple(v[c] for c in cols) for v in inv.values()}, links


def serial_medicine_changes(folder):
    users = {u["user_id"] for u in table(folder, "users")}
    companies = {c["company_id"] for c in table(folder, "companies")}
    meds = {m["id"] for m in table(folder, "medicines")}
    lines = {}
    for li in table(folder, "order_items"):
        lines[li["medicine_id"]] = lines.get(li["medicine_id"], 0) + 1
    adds, added = {}, set()
    for r in sorted(requests_of(folder, "POST", "/api/medicines"), key=lambda r: r["seq"]):
        if r["user_id"] not in users:
            continue
        f = parse_body(r["content_type"], r["body"])
        if f is None:
            adds[r["request_id"]] = (r["seq"], None, "malformed")
            continue
        mid, company, price = truthy(f.get("ID"), "int"), truthy(f.get("CompanyID"), "int"), truthy(f.get("Price"), "dec")
        if mid is None or not f.get("Name") or company is None or price is None:
            outcome = "missing_field"
        elif company not in companies:
            outcome = "unknown_company"
        elif mid in meds or mid in added:
            outcome = "duplicate_id"
        else:
            outcome = "added"
            added.add(mid)
        adds[r["request_id"]] = (r["seq"], mid, outcome)
    deletes, gone = {}, set()
    for r in sorted(requests_of(folder, "DELETE", "/api/medicines/[0-9]+"), key=lambda r: r["seq"]):
        if r["user_id"] not in users:
            continue
        mid = int(r["path"].rsplit("/", 1)[1])
        if mid in meds and mid not in gone:
            gone.add(mid)
            deletes[r["request_id"]] = (r["seq"], mid, "deleted", lines.get(mid, 0))
        else:
            deletes[r["request_id"]] = (r["seq"], mid, "not_found", 0)
    return adds, deletes
