"""The whole request log applied in plain Python, one request at a time: what a replay must equal."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from tests.models import EMAIL, _band, fold, order_items, table
from tests.test_feeds import blank, iso, leading_decimal, leading_int, number, parse_body, requests_of, truthy

NAMES = (
    "companies suppliers medicines medicine_suppliers inventory medicine_batches users pharmacies purchase_orders "
    "order_items invoices donations reward_points medicine_alerts"
).split()
PROFILE = {
    "address": "address", "phone": "phone", "social_media": "socialMedia", "website": "website",
    "delivery_service": "deliveryService", "license_number": "licenseNumber", "operating_hours": "operatingHours",
}
WHITE = " \t\n\r\x0b\x0c\xa0﻿     　" + "".join(map(chr, range(0x2000, 0x200B)))


class Model:
    def __init__(self, folder, given=None):
        self.rows = given or {name: table(folder, name) for name in NAMES}
        self.card = []
        key = lambda name, column: {r[column]: r for r in self.rows[name]}
        self.users, self.stock, self.meds = key("users", "user_id"), key("inventory", "medicine_id"), key("medicines", "id")
        self.invoices, self.orders = key("invoices", "invoice_id"), key("purchase_orders", "order_id")
        self.links = {(r["medicine_id"], r["supplier_id"]): r for r in self.rows["medicine_suppliers"]}
        self.next = {
            name: max((r[column] for r in self.rows[name]), default=0)
            for name, column in (
                ("users", "user_id"), ("pharmacies", "id"), ("purchase_orders", "order_id"), ("order_items", "order_item_id"),
                ("invoices", "invoice_id"), ("donations", "donation_id"), ("reward_points", "reward_point_id"),
            )
        }

    def new_id(self, name):
        self.next[name] += 1
        return self.next[name]

    def number_upserts(self, requests):
        readable = [r for r in requests if r["method"] == "POST" and r["path"] == "/api/inventory" and r["fields"] is not None]
        asked = {r["request_id"]: truthy(r["fields"].get("MedicineID"), "int") for r in readable}
        top = max([0, *self.stock, *self.meds, *[m for m in asked.values() if m]])
        for r in readable:
            if asked[r["request_id"]] is None:
                top += 1
                asked[r["request_id"]] = top
        return asked

    def run(self, requests):
        requests = sorted(requests, key=lambda r: r["seq"])
        for r in requests:
            r["fields"] = parse_body(r["content_type"], r["body"])
        self.ids = self.number_upserts(requests)
        routes = [
            ("POST", "/api/orders", self.order), ("PUT", "/api/invoices/([0-9]+)/payment", self.pay),
            ("POST", "/api/inventory", self.upsert), ("PUT", "/api/inventory/([0-9]+)", self.update),
            ("DELETE", "/api/inventory/([0-9]+)", self.remove), ("POST", "/api/medicines", self.add),
            ("DELETE", "/api/medicines/([0-9]+)", self.drop), ("POST", "/auth/register", self.sign_up),
            ("PUT", "/api/profile", self.edit),
        ]
        for r in requests:
            for method, path, apply in routes:
                if r["method"] == method and (found := re.fullmatch(path, r["path"])):
                    apply(r, r["fields"], *map(int, found.groups()))
        self.rows |= {
            "users": list(self.users.values()), "inventory": list(self.stock.values()), "medicines": list(self.meds.values()),
            "invoices": list(self.invoices.values()), "purchase_orders": list(self.orders.values()),
            "medicine_suppliers": list(self.links.values()),
        }
        return self

    def move(self, r, medicine, movement, after):
        before = self.stock.get(medicine)
        self.card.append((medicine, r["seq"], r["request_id"], movement, before and before["current_stock"], after))

    def is_admin(self, r):
        return r["user_id"] in self.users and self.users[r["user_id"]]["role"] == "admin"

    def stock_fields(self, f):
        text = f.get("CurrentStock")
        supplier = None if blank(f.get("SupplierID")) else number(f.get("SupplierID"), "int")
        price = leading_decimal(f.get("Price"))
        stock = 0 if blank(text) else leading_int(text)
        return stock, supplier or None, Decimal("0.00") if price is None else price

    def write(self, r, f, medicine, category):
        stock, supplier, price = self.stock_fields(f)
        self.move(r, medicine, "set", stock)
        self.stock[medicine] = dict(
            medicine_id=medicine, medicine_name=None if blank(f.get("MedicineName")) else f["MedicineName"], category=category,
            current_stock=stock, expiry_date=iso(f.get("ExpiryDate")), status=_band(stock), total_quantity=stock, supplier_id=supplier,
        )

    def link(self, f, medicine):
        _, supplier, price = self.stock_fields(f)
        if supplier:
            self.links[medicine, supplier] = dict(medicine_id=medicine, supplier_id=supplier, supply_price=price)

    def upsert(self, r, f):
        if f is None or not self.is_admin(r) or blank(f.get("MedicineName")) or self.stock_fields(f)[0] is None:
            return
        medicine = self.ids[r["request_id"]]
        self.write(r, f, medicine, "General" if blank(f.get("Category")) else f["Category"])
        if medicine not in self.meds:
            self.meds[medicine] = dict(
                id=medicine, name=f["MedicineName"], description="Inventory item: " + f["MedicineName"],
                company_id=min((c["company_id"] for c in self.rows["companies"]), default=1), production_date=None,
                expiry_date=None, price=self.stock_fields(f)[2],
            )
        self.link(f, medicine)

    def update(self, r, f, medicine):
        if f is None or not self.is_admin(r) or self.stock_fields(f)[0] is None:
            return
        if medicine in self.stock:
            self.write(r, f, medicine, None if blank(f.get("Category")) else f["Category"])
        if medicine in self.meds and self.stock_fields(f)[2] != 0:
            self.meds[medicine]["price"] = self.stock_fields(f)[2]
        self.link(f, medicine)

    def remove(self, r, f, medicine):
        if self.is_admin(r) and medicine in self.stock:
            self.move(r, medicine, "removed", None)
            del self.stock[medicine]

    def add(self, r, f):
        if r["user_id"] not in self.users or f is None:
            return
        medicine, company, price = truthy(f.get("ID"), "int"), truthy(f.get("CompanyID"), "int"), truthy(f.get("Price"), "dec")
        known = {c["company_id"] for c in self.rows["companies"]}
        if medicine and f.get("Name") and company in known and price is not None and medicine not in self.meds:
            self.meds[medicine] = dict(
                id=medicine, name=f["Name"], description=f.get("Description") or None, company_id=company,
                production_date=iso(f.get("ProductionDate")), expiry_date=iso(f.get("ExpiryDate")), price=price,
            )

    def drop(self, r, f, medicine):
        if r["user_id"] not in self.users or medicine not in self.meds:
            return
        del self.meds[medicine]
        if medicine in self.stock:
            self.move(r, medicine, "removed", None)
            del self.stock[medicine]
        self.links = {k: v for k, v in self.links.items() if k[0] != medicine}
        for name in ("order_items", "medicine_batches", "medicine_alerts"):
            self.rows[name] = [x for x in self.rows[name] if x["medicine_id"] != medicine]

    def sign_up(self, r, f):
        if f is None or not f.get("username") or not f.get("email") or not EMAIL.fullmatch(f["email"]):
            return
        keys = {fold(f["username"]), fold(f["email"])}
        if any(fold(u["username"]) in keys or (u["email"] is not None and fold(u["email"]) in keys) for u in self.users.values()):
            return
        if any(p["email"] is not None and fold(p["email"]) == fold(f["email"]) for p in self.rows["pharmacies"]):
            return
        name = f.get("fullName") or f["username"]
        user = self.new_id("users")
        self.users[user] = dict(
            user_id=user, username=f["username"], email=f["email"], full_name=name, role=f.get("role") or "user", reward_points=0
        )
        self.rows["pharmacies"].append(
            dict.fromkeys(PROFILE) | dict(
                id=self.new_id("pharmacies"), name=name, address=f.get("address") or "Address not provided",
                phone=f.get("phone") or None, email=f["email"], established_date=None,
            )
        )

    def edit(self, r, f):
        user = self.users.get(r["user_id"])
        if user is None or f is None:
            return
        user["full_name"], user["email"] = f.get("fullName") or user["full_name"], f.get("email") or user["email"]
        for shop in self.rows["pharmacies"]:
            if user["email"] is not None and shop["email"] is not None and fold(shop["email"]) == fold(user["email"]):
                for column, name in PROFILE.items():
                    shop[column] = (f.get(name) or "").strip(WHITE) or None
                shop["established_date"] = iso((f.get("establishedDate") or "").strip(WHITE))

    def order(self, r, f):
        items, user = order_items(f), self.users.get(r["user_id"])
        total, redeemed = number((f or {}).get("TotalAmount"), "dec"), number((f or {}).get("redeemedPoints"), "int") or 0
        if user is None or not items or any(q < 0 for _, _, q, _ in items) or total is None:
            return
        units = {}
        for _, medicine, quantity, _ in items:
            units[medicine] = units.get(medicine, 0) + quantity
        pharmacy, supplier = truthy(f.get("PharmacyID"), "int"), truthy(f.get("SupplierID"), "int")
        if redeemed > 0 and (user["reward_points"] or 0) < redeemed:
            return
        if any(m not in self.stock or q > (self.stock[m]["current_stock"] or 0) for m, q in units.items()):
            return
        if pharmacy is not None and all(p["id"] != pharmacy for p in self.rows["pharmacies"]):
            return
        if supplier is not None and all(s["supplier_id"] != supplier for s in self.rows["suppliers"]):
            return
        lots = {
            m: sorted(
                (b for b in self.rows["medicine_batches"] if b["medicine_id"] == m and (b["quantity"] or 0) > 0),
                key=lambda b: (b["expiry_date"] is not None, b["expiry_date"] or 0, b["batch_id"]),
            )
            for m in units
        }
        if any(q > sum(b["quantity"] for b in lots[m]) for m, q in units.items()):
            return
        for m, q in units.items():
            row = self.stock[m]
            self.move(r, m, "sold", row["current_stock"] - q)
            row["current_stock"] -= q
            row["status"] = _band(row["current_stock"])
            row["total_quantity"] = None if row["total_quantity"] is None else row["total_quantity"] - q
            for lot in lots[m]:
                drawn = min(q, lot["quantity"])
                lot["quantity"] -= drawn
                q -= drawn
        net = max(Decimal("0.00"), total - max(redeemed, 0))
        order, day = self.new_id("purchase_orders"), r["ts"].date()
        self.orders[order] = dict(order_id=order, user_id=r["user_id"], pharmacy_id=pharmacy, supplier_id=supplier, order_date=day, total_amount=net)
        for _, medicine, quantity, price in items:
            self.rows["order_items"].append(
                dict(order_item_id=self.new_id("order_items"), order_id=order, medicine_id=medicine, quantity=quantity, unit_price=price)
            )
        invoice = self.new_id("invoices")
        self.invoices[invoice] = dict(
            invoice_id=invoice, order_id=order, invoice_date=day, total_amount=net, payment_status="Pending" if net else "Paid"
        )
        if redeemed > 0:
            self.score(r, user, order, 0, redeemed)

    def score(self, r, user, order, earned, redeemed):
        user["reward_points"] = (user["reward_points"] or 0) + earned - redeemed
        self.rows["reward_points"].append(
            dict(reward_point_id=self.new_id("reward_points"), user_id=user["user_id"], order_id=order, points_earned=earned,
                 points_redeemed=redeemed, transaction_date=r["ts"])
        )

    def pay(self, r, f, invoice_id):
        invoice = self.invoices.get(invoice_id)
        order = self.orders.get(invoice["order_id"]) if invoice else None
        if f is None or order is None or order["user_id"] is None or order["user_id"] != r["user_id"] or invoice["payment_status"] == "Paid":
            return
        invoice["payment_status"] = f.get("paymentStatus") or "Paid"
        if invoice["payment_status"] == "Paid":
            amount = (invoice["total_amount"] * Decimal("0.025")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            self.rows["donations"].append(
                dict(donation_id=self.new_id("donations"), invoice_id=invoice_id, donation_amount=amount, donation_date=r["ts"])
            )
            points = math.floor(invoice["total_amount"])
            if r["user_id"] in self.users:
                self.score(r, self.users[r["user_id"]], order["order_id"], points, 0)


def serial_log(folder):
    requests = [dict(r) for method in ("POST", "PUT", "DELETE") for r in requests_of(folder, method, ".*")]
    return Model(folder).run(requests)
