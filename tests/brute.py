"""Plain-Python statements of the load and write rules, row by row in seq order.

They follow the rules' wording one message at a time and serve as the
brute-force side of the tests.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

LIMITS = {"payment_method": 30, "status": 20, "donation_comment": 300}


def clean(text):
    if text is None:
        return None
    t = text.strip()
    return t or None


def parse_long(text):
    t = clean(text)
    if t is None:
        return None, True
    if not re.fullmatch(r"-?[0-9]+", t):
        return None, False
    v = int(t)
    return (v, True) if -(2 ** 63) <= v < 2 ** 63 else (None, False)


def parse_amount(text):
    t = clean(text)
    if t is None:
        return None, True
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None, False
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, False
    return (v, True) if abs(v) < Decimal(10) ** 13 else (None, False)


def parse_date(text):
    t = clean(text)
    if t is None:
        return None, True
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?", t)
    if not m:
        return None, False
    try:
        parts = [int(x) if x else 0 for x in (m[1], m[2], m[3], m[5], m[6], m[7])]
        return dt.datetime(*parts), True
    except ValueError:
        return None, False


def conform(row: dict) -> dict:
    out = {"seq": row["seq"]}
    error = None
    for c in ("donation_id", "donor_id", "project_id"):
        out[c], ok = parse_long(row[c])
        if not ok and error is None:
            error = ("TYPE", c)
    out["donation_date"], ok = parse_date(row["donation_date"])
    if not ok and error is None:
        error = ("TYPE", "donation_date")
    out["amount"], ok = parse_amount(row["amount"])
    if not ok and error is None:
        error = ("TYPE", "amount")
    for c, limit in LIMITS.items():
        v = clean(row[c])
        if v is not None and len(v.encode("utf-8")) > limit:
            out[c] = None
            if error is None:
                error = ("LENGTH", c)
        else:
            out[c] = v
    if error is None:
        for c in ("donation_id", "donor_id", "project_id"):
            if out[c] is None:
                error = ("NOT_NULL", c)
                break
    out["error_code"], out["error_column"] = error or (None, None)
    return out


def distinct_by_seq(rows):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def insert_donations(intake, stored_ids, donors, projects, as_of):
    """One outcome per seq: (seq, donation_id, status, donation_date, error_code), plus accepted rows."""
    ids = set(stored_ids)
    outcomes, accepted = [], []
    for r in distinct_by_seq(intake):
        c = conform(r)
        code = c["error_code"]
        status = date = None
        if code is None:
            status = c["status"] or ("MAJOR" if c["amount"] is not None and c["amount"] >= 1_000_000 else "RECEIVED")
            date = c["donation_date"] or as_of
            if c["amount"] is not None and c["amount"] <= 0:
                code = "-20001"
            elif c["donor_id"] not in donors or c["project_id"] not in projects:
                code = "FOREIGN_KEY"
            elif c["donation_id"] in ids:
                code = "PRIMARY_KEY"
            else:
                ids.add(c["donation_id"])
                accepted.append({**c, "status": status, "donation_date": date})
        elif code not in ("TYPE", "LENGTH", "NOT_NULL"):
            pass
        outcomes.append((c["seq"], c["donation_id"], status, date, code))
    return outcomes, accepted


def upsert_donations(intake, stored: dict, donors, projects, as_of):
    """Final table as {donation_id: row dict} after single statements in seq order."""
    table = dict(stored)
    for r in distinct_by_seq(intake):
        c = conform(r)
        if c["error_code"] is not None:
            continue
        if c["amount"] is not None and c["amount"] <= 0:
            continue
        if c["donor_id"] not in donors or c["project_id"] not in projects:
            continue
        row = {k: c[k] for k in ("donation_id", "donor_id", "project_id", "donation_date", "amount",
                                 "payment_method", "status", "donation_comment")}
        if c["donation_id"] not in table:
            row["status"] = row["status"] or ("MAJOR" if row["amount"] is not None and row["amount"] >= 1_000_000
                                              else "RECEIVED")
            row["donation_date"] = row["donation_date"] or as_of
        table[c["donation_id"]] = row
    return table


def expense_cap(batch, stored_spend: dict, budgets: dict, cap=Decimal("1.5")):
    """{seq: error_code} folding each project's batch rows in seq order."""
    spent = dict(stored_spend)
    out = {}
    for r in sorted(batch, key=lambda r: r["seq"]):
        p, amount = r["project_id"], r["amount"]
        if p not in budgets:
            out[r["seq"]] = "-20003"
            continue
        budget = budgets[p]
        so_far = spent.get(p, Decimal(0))
        if budget is not None and amount is not None and so_far + amount > cap * budget:
            out[r["seq"]] = "-20002"
            continue
        spent[p] = so_far + (amount or Decimal(0))
        out[r["seq"]] = None
    return out


def register(requests, stored_pairs, max_ev_id, events, volunteers):
    """{seq: (outcome, ev_id, hours)} as single calls in seq order."""
    pairs = set(stored_pairs)
    next_id = max_ev_id
    out = {}
    for r in distinct_by_seq(requests):
        e, v = r["event_id"], r["volunteer_id"]
        hours = r["hours_volunteered"] if r["hours_given"] else Decimal("0.00")
        if e is None or v is None:
            out[r["seq"]] = ("NOT_NULL", None, hours)
        elif (e, v) in pairs:
            out[r["seq"]] = ("DUPLICATE", None, hours)
        elif e not in events or v not in volunteers:
            out[r["seq"]] = ("FOREIGN_KEY", None, hours)
        else:
            next_id += 1
            pairs.add((e, v))
            out[r["seq"]] = ("INSERTED", next_id, hours)
    return out
