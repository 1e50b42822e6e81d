"""Literal, one-request-at-a-time versions of the request-log rules.

They hold the whole state in Python dicts and apply requests in ``seq``
order, exactly as the rules are stated.  The Spark operators must agree with
them on every request.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

LIMIT = Decimal("99999999.99")
STATUSES = {"pending", "sent", "received", "cancelled"}


def k(v):
    return None if v is None else v.strip(" ").upper()


def to_cents(price):
    """(cents, six-decimal price) of a float amount, or (None, None) when not representable."""
    if price is None or (isinstance(price, float) and not math.isfinite(price)):
        return None, None
    try:
        p6 = Decimal(repr(float(price))).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    except InvalidOperation:
        return None, None
    if abs(p6) >= Decimal("1000000000000"):
        return None, None
    return Decimal(repr(float(price))).quantize(Decimal("0.01"), ROUND_HALF_UP), p6


def admit_sales(requests, parts, max_sale_id):
    """record_sales, one request at a time.  ``requests`` and ``parts`` are lists of dicts."""
    stock = {}
    for p in sorted(parts, key=lambda p: p["part_id"]):
        stock.setdefault(k(p["part_id"]), p["current_stock"])
    out = []
    next_id = max_sale_id + 1
    for r in sorted(requests, key=lambda r: r["seq"]):
        pid = k(r["part_id"])
        qty = r["quantity"]
        cents, p6 = to_cents(r["unit_price"])
        total = None if p6 is None or qty is None else (p6 * qty).quantize(Decimal("0.01"), ROUND_HALF_UP)
        invalid = pid is None or qty is None or cents is None or abs(cents) > LIMIT or total is None or abs(total) > LIMIT
        row = {
            "seq": r["seq"],
            "part_id": pid,
            "quantity": qty,
            "unit_price": cents if cents is not None and abs(cents) <= LIMIT else None,
            "sale_date": r["sale_date"] or r["received_at"].date(),
            "accepted": False,
            "reason": None,
            "available": None,
            "sale_id": None,
            "total_price": total if total is not None and abs(total) <= LIMIT else None,
            "stock_after": None,
        }
        if invalid:
            row["reason"] = "invalid"
        elif pid not in stock:
            row["reason"] = "part_not_found"
        elif qty > stock[pid]:
            row["reason"] = "insufficient_stock"
            row["available"] = stock[pid]
            row["stock_after"] = stock[pid]
        else:
            stock[pid] -= qty
            row["accepted"] = True
            row["sale_id"] = next_id
            next_id += 1
            row["stock_after"] = stock[pid]
        out.append(row)
    return out, stock


def apply_orders(requests, orders):
    """apply_order_requests and the resulting orders, one request at a time."""
    state = {o["order_id"]: dict(o) for o in orders}
    out = []
    for r in sorted(requests, key=lambda r: r["seq"]):
        act = (r["action"] or "").strip().lower()
        oid = r["order_id"]
        row = {"seq": r["seq"], "order_id": oid, "action": r["action"], "effect": None, "reason": None, "status": None, "restocked": 0}
        order = state.get(oid) if oid is not None else None
        if order is None:
            row["effect"] = "ignored"
        elif act == "delete":
            row["effect"] = "deleted"
            del state[oid]
        else:
            clean = None if r["status"] is None else r["status"].strip(" ").lower()
            if act == "update" and clean in STATUSES:
                row["effect"] = "updated"
                row["status"] = clean
                order["status"] = clean
                order["notes"] = r["notes"]
                if r["status"] == "received":
                    row["restocked"] = order["quantity_ordered"]
            else:
                row["effect"] = "rejected"
                row["reason"] = "invalid"
        out.append(row)
    return out, state


VENDOR_LIMITS = {"vendor_id": 10, "vendor_name": 100, "contact_person": 100, "phone": 20, "email": 100, "city": 50}
VENDOR_FIELDS = ["vendor_name", "contact_person", "phone", "email", "address", "city"]


def apply_vendors(requests, vendors, now):
    state = {k(v["vendor_id"]): dict(v) for v in vendors}
    out = []
    for r in sorted(requests, key=lambda r: r["seq"]):
        vid = k(r["vendor_id"])
        act = (r["action"] or "").strip().lower()
        vals = dict(r, vendor_id=vid)
        too_long = any(vals[c] is not None and len(vals[c]) > n for c, n in VENDOR_LIMITS.items())
        effect, reason = None, None
        if act == "insert":
            if vid is None or r["vendor_name"] is None or too_long:
                effect, reason = "rejected", "invalid"
            elif vid in state:
                effect, reason = "rejected", "duplicate_key"
            else:
                effect = "inserted"
                state[vid] = {"vendor_id": vid, **{c: r[c] for c in VENDOR_FIELDS}, "created_at": now}
        elif act == "update":
            if all(r[c] is None for c in VENDOR_FIELDS):
                effect, reason = "rejected", "no_fields"
            elif vid not in state:
                effect = "ignored"
            elif too_long:
                effect, reason = "rejected", "invalid"
            else:
                effect = "updated"
                for c in VENDOR_FIELDS:
                    if r[c] is not None:
                        state[vid][c] = r[c]
        elif act == "delete":
            if vid in state:
                effect = "deleted"
                del state[vid]
            else:
                effect = "ignored"
        else:
            effect, reason = "rejected", "invalid"
        out.append({"seq": r["seq"], "vendor_id": vid, "action": r["action"], "effect": effect, "reason": reason})
    return out, state


PART_LIMITS = {"part_id": 20, "part_name": 150, "vehicle_type": 50, "manufacturer": 100, "vendor_id": 10, "rack_number": 20}
PART_FIELDS = ["part_name", "vehicle_type", "manufacturer", "vendor_id", "price", "current_stock", "rack_number"]


def apply_parts(requests, parts, vendor_ids, referenced, now):
    state = {k(p["part_id"]): dict(p) for p in parts}
    vendor_keys = {k(v) for v in vendor_ids}
    out = []
    for r in sorted(requests, key=lambda r: r["seq"]):
        pid = k(r["part_id"])
        vid = k(r["vendor_id"])
        act = (r["action"] or "").strip().lower()
        cents, _ = to_cents(r["price"])
        bad_price = r["price"] is not None and (cents is None or abs(cents) > LIMIT)
        vals = dict(r, part_id=pid, vendor_id=vid)
        too_long = any(vals[c] is not None and len(vals[c]) > n for c, n in PART_LIMITS.items())
        invalid_any = too_long or bad_price
        unknown_vendor = vid is not None and vid not in vendor_keys
        new = {c: vals[c] for c in PART_FIELDS}
        new["price"] = cents
        effect, reason = None, None
        if act == "insert":
            missing = any(r[c] is None for c in ["part_id", "part_name", "vehicle_type", "manufacturer", "price", "current_stock"])
            if missing or invalid_any:
                effect, reason = "rejected", "invalid"
            elif unknown_vendor:
                effect, reason = "rejected", "unknown_vendor"
            elif pid in state:
                effect, reason = "rejected", "duplicate_key"
            else:
                effect = "inserted"
                state[pid] = {"part_id": pid, **new, "created_at": now, "updated_at": now}
        elif act == "update":
            if all(r[c] is None for c in PART_FIELDS):
                effect, reason = "rejected", "no_fields"
            elif pid not in state:
                effect = "ignored"
            elif invalid_any:
                effect, reason = "rejected", "invalid"
            elif unknown_vendor:
                effect, reason = "rejected", "unknown_vendor"
            else:
                effect = "updated"
                row = state[pid]
                changed = False
                for c in PART_FIELDS:
                    if new[c] is not None and new[c] != row[c]:
                        row[c] = new[c]
                        changed = True
                if changed:
                    row["updated_at"] = now
        elif act == "delete":
            if pid not in state:
                effect = "ignored"
            elif pid in referenced:
                effect, reason = "rejected", "referenced"
            else:
                effect = "deleted"
                del state[pid]
        else:
            effect, reason = "rejected", "invalid"
        out.append({"seq": r["seq"], "part_id": pid, "action": r["action"], "effect": effect, "reason": reason})
    return out, state
