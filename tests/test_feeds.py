"""Request-body feeds compared with a plain-Python reading of the same log."""

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from urllib.parse import unquote_plus

import pandas as pd
import pytest

from rxflow.plans import jobs

JS_SPACE = "\\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
FORM = re.compile(r"^[^&=]+=[^&=]*(&[^&=]+=[^&=]*)*\Z")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def parse_body(ct, body):
    if body is None:
        return None
    base = (ct or "").split(";")[0].strip().lower()
    as_json = base == "application/json" or (ct is None and body.lstrip().startswith("{"))
    as_form = base == "application/x-www-form-urlencoded" or (ct is None and not as_json)
    if as_json:
        try:
            obj = json.loads(body)
        except ValueError:
            return None
        return {k: _text(v) for k, v in obj.items()} if isinstance(obj, dict) else None
    if as_form:
        if not FORM.match(body) or re.search(r"%(?![0-9A-Fa-f]{2})", body):
            return None
        out = {}
        for pair in body.split("&"):
            k, v = pair.split("=", 1)
            try:
                out[unquote_plus(k, errors="strict")] = unquote_plus(v, errors="strict")
            except UnicodeDecodeError:
                return None
        return out
    return None


def number(text, kind):
    if text is None:
        return None
    t = text.strip()
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    if kind == "int":
        return int(d)
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def truthy(text, kind):
    n = number(text, kind)
    return n if n else None


def requests_of(folder, method, pattern):
    df = pd.read_parquet(os.path.join(folder, "api_requests.parquet"))
    df = df[(df.method == method) & df.path.str.fullmatch(pattern)].drop_duplicates("request_id")
    return [r._asdict() for r in df.astype(object).where(df.notna(), None).itertuples(index=False)]


def expected_lines(folder):
    out = set()
    for r in requests_of(folder, "POST", "/api/orders"):
        fields = parse_body(r["content_type"], r["body"])
        items = None
        if fields is not None and fields.get("items") is not None:
            try:
                items = json.loads(fields["items"])
            except ValueError:
                items = None
            if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
                items = None
        if not items:
            out.add((r["request_id"], r["seq"], None, None, None, None, "empty_order"))
            continue
        for pos, item in enumerate(items, 1):
            item = {k: _text(v) for k, v in item.items()}
            mid = truthy(item.get("MedicineID"), "int") or truthy(item.get("id"), "int")
            qty = truthy(item.get("Quantity"), "int") or truthy(item.get("quantity"), "int") or 1
            price = truthy(item.get("UnitPrice"), "dec") or truthy(item.get("unitPrice"), "dec") or Decimal("0.00")
            reason = "invalid_quantity" if qty < 0 else ("missing_medicine" if mid is None else None)
            out.add((r["request_id"], r["seq"], pos, mid, qty, price, reason))
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_normalize_order_lines(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in jobs.normalize_order_lines(spark, folder).collect()}
    assert got == expected_lines(folder)


def leading_int(text):
    m = re.match(rf"^[{JS_SPACE}]*([+-]?[0-9]+)", text)
    return int(m.group(1)) if m else None


def leading_decimal(text):
    m = re.match(rf"^[{JS_SPACE}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)", text or "")
    return Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if m else None


def blank(v):
    return v is None or re.sub(rf"^[{JS_SPACE}]+|[{JS_SPACE}]+$", "", v) == ""


def iso(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def expected_inventory(folder):
    out = set()
    rows = [(r, "upsert") for r in requests_of(folder, "POST", "/api/inventory")]
    rows += [(r, "update") for r in requests_of(folder, "PUT", "/api/inventory/[0-9]+")]
    for r, mode in rows:
        f = parse_body(r["content_type"], r["body"])
        g = (f or {}).get
        stock_text = g("CurrentStock")
        stock = 0 if blank(stock_text) else leading_int(stock_text)
        if mode == "update":
            mid = int(r["path"].rsplit("/", 1)[1])
        else:
            mid = truthy(g("MedicineID"), "int")
        cat = g("Category")
        cat = "General" if mode == "upsert" and blank(cat) else (None if cat == "" else cat)
        sup = g("SupplierID")
        sup = None if blank(sup) else number(sup, "int")
        reason = None
        if f is None:
            reason = "malformed_body"
        elif mode == "upsert" and blank(g("MedicineName")):
            reason = "missing_name"
        elif not blank(stock_text) and stock is None:
            reason = "bad_stock"
        price = leading_decimal(g("Price"))
        out.add((r["request_id"], mode, mid, g("MedicineName"), cat, stock,
                 price if price is not None else Decimal("0.00"), iso(g("ExpiryDate")), sup, reason))
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_clean_inventory_feed(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in jobs.clean_inventory_feed(spark, folder).collect()}
    assert got == expected_inventory(folder)


def test_clean_profile_feed(spark, odd_dir):
    want = set()
    for r in requests_of(odd_dir, "PUT", "/api/profile"):
        f = parse_body(r["content_type"], r["body"])
        if f is None:
            continue

        def trimmed(k):
            v = f.get(k)
            if v is None:
                return None
            v = re.sub(rf"^[{JS_SPACE}]+|[{JS_SPACE}]+$", "", v)
            return v or None

        est = f.get("establishedDate")
        est = iso(re.sub(rf"^[{JS_SPACE}]+|[{JS_SPACE}]+$", "", est)) if est is not None else None
        want.add((r["request_id"], r["user_id"], f.get("fullName") or None, f.get("email") or None,
                  trimmed("address"), trimmed("phone"), trimmed("socialMedia"), trimmed("website"),
                  trimmed("deliveryService"), trimmed("licenseNumber"), trimmed("operatingHours"), est))
    got = {tuple(r) for r in jobs.clean_profile_feed(spark, odd_dir).collect()}
    assert got == want


def test_parse_requests_kinds(spark, odd_dir):
    rows = jobs.parse_requests(spark, odd_dir).collect()
    df = pd.read_parquet(os.path.join(odd_dir, "api_requests.parquet"))
    assert len(rows) == df.request_id.nunique()
    kinds = {r.request_id: (r.kind, r.target_id, r.body_ok, r.reject_reason) for r in rows}
    for r in df.drop_duplicates("request_id").itertuples():
        kind, target, ok, reason = kinds[r.request_id]
        if r.method == "PUT" and re.fullmatch(r"/api/invoices/[0-9]+/payment", r.path):
            assert kind == "payment" and target == int(r.path.split("/")[3])
            body = None if pd.isna(r.body) else r.body
            ct = None if pd.isna(r.content_type) else r.content_type
            if body is None:
                assert reason == "missing_body"
            elif parse_body(ct, body) is None:
                assert reason == "malformed_body"
            else:
                assert ok and reason is None
        elif r.method == "GET" and r.path.startswith("/api/medicines?"):
            assert kind == "other" and target is None and ok
