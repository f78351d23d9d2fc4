"""Load and write rules against their row-by-row statements in tests/brute.py."""

import datetime as dt
from decimal import Decimal as D

import pytest
from hypothesis import strategies as st
from almoner.plans import jobs, reports
from almoner.sources.tables import read_tables
from tests import brute

AS_OF = dt.datetime(2026, 1, 1)
SCALES = ["sf0.01", "odd"]


def _dicts(df):
    return [r.asDict() for r in df.collect()]


amounts = st.one_of(st.none(), st.decimals(min_value=-50, max_value=400, places=2, allow_nan=False))


def test_check_intake_keys(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    t = read_tables(spark, folder)
    got = {r["seq"]: (r["donation_id"], r["flag"]) for r in reports.check_intake_keys(spark, folder).collect()}
    stored = {r[0] for r in t.donation.select("donation_id").collect()}
    want, seen = {}, set()
    for r in brute.distinct_by_seq(_dicts(t.donation_intake)):
        v, ok = brute.parse_long(r["donation_id"])
        if not ok:
            continue
        flag = "NULL_KEY" if v is None else "STORED" if v in stored else "REPEATED" if v in seen else None
        if v is not None:
            seen.add(v)
        want[r["seq"]] = (v, flag)
    assert got == want


def test_insert_expenses_job(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.01")
    t = read_tables(spark, folder)
    from pyspark.sql import functions as F
    batch = t.expenses.where(F.col("expense_id") % 4 == 0).withColumn("seq", F.col("expense_id"))
    stored = t.expenses.where(F.col("expense_id") % 4 != 0)
    out = jobs.insert_expenses(spark, folder, batch, stored, out_dir=scratch)
    got = {r["seq"]: r["error_code"] for r in out.collect()}
    budgets = {r["project_id"]: r["budget"] for r in t.projects.collect()}
    staff = {r[0] for r in t.staff.select("staff_id").collect()}
    spend = {}
    for r in stored.collect():
        spend[r["project_id"]] = spend.get(r["project_id"], D(0)) + (r["amount"] or D(0))
    rows = _dicts(batch)
    early = {r["seq"]: "-20003" if r["project_id"] not in budgets else "FOREIGN_KEY" if r["staff_id"] not in staff
             else None for r in rows}
    capped = brute.expense_cap([r for r in rows if early[r["seq"]] is None], spend, budgets)
    assert got == {**{s: c for s, c in early.items() if c}, **capped}
    written = spark.read.parquet(f"{scratch}/expenses").count()
    assert written == stored.count() + sum(1 for c in got.values() if c is None)
