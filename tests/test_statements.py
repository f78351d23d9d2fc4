"""Statements, shortfalls, staffing gaps, requested histories, updates and the consistent copy, on
hand-worked rows. All names and amounts are made up."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from almoner.operators import donors, finance, organisations, volunteers
from almoner.plans import jobs
from almoner.schema import SPECS, STORED_TABLES
from almoner.sources.tables import read_tables
from tests.fixture import frame, hand_tables, ts


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def gift(i, day, amount, project=1, donor=1):
    return dict(donation_id=i, donor_id=donor, project_id=project, donation_date=ts(day), amount=amount and D(amount))


def spend(i, day, amount, project=1):
    return dict(expense_id=i, project_id=project, staff_id=1, expense_date=ts(day), amount=amount and D(amount))


def test_shortfalls_count_whole_days(spark):
    t = hand_tables(spark)
    donation = frame(spark, "donation", [
        gift(1, "2024-01-05 20:00:00", "100"), gift(2, "2024-03-01", "50"), gift(3, None, "999"), gift(4, "2024-01-01", None),
        gift(5, "2024-02-01", "10", 2), gift(6, "2024-02-01", "10", 77)])
    expenses = frame(spark, "expenses", [
        spend(1, "2024-01-05 08:00:00", "100"),          # paid before the gift of the same day: no shortfall
        spend(2, "2024-02-01", "30"), spend(3, "2024-02-10", "-5"), spend(4, "2024-02-20", "5"), spend(5, "2024-12-31", "15"),
        spend(6, "2024-02-01", "10", 2), spend(7, "2024-02-01", "90", 77)])
    got = rows(finance.project_cash_shortfalls(t.replace(donation=donation, expenses=expenses)))
    assert got == {(1, "Wells", dt.date(2024, 2, 1), D("-30.00"), dt.date(2024, 2, 1), D("5.00"))}


def test_annual_statement_carries_the_balance(spark):
    t = hand_tables(spark)
    got = sorted(rows(organisations.ngo_annual_statement(t)))
    # 2024: gifts 100 + 100 + 200, expenses 250 + 50, three events with sign-ups of two people and 10 hours.
    assert got == [(1, 2024, D(400), D(300), D(100), 3, 2, D(10)), (1, 2025, D(50), D(0), D(150), 0, 0, D(0))]


def test_every_equal_gift_is_on_the_statement(spark):
    t = hand_tables(spark)
    many = [gift(i, "2023-05-05", "1", donor=2) for i in range(5000, 0, -1)]
    donation = frame(spark, "donation", [gift(2, "2024-01-02", "5"), gift(1, "2024-01-02", "5", 99), gift(3, "2024-01-01", "7"), gift(4, None, "5"),
                                         gift(5, "2024-01-01", None), gift(6, "2024-01-01", "1", donor=99)] + many)
    got = {(r["donor_id"], r["year"]): r for r in donors.donor_year_statements(t.replace(donation=donation)).collect()}
    assert set(got) == {(1, 2024), (2, 2023)}
    one = got[1, 2024]
    assert (one["name"], one["gift_count"], one["total_amount"]) == ("D1", 3, D(17))
    assert [tuple(g) for g in one["gifts"]] == [(3, ts("2024-01-01"), "Wells", D(7)), (1, ts("2024-01-02"), None, D(5)), (2, ts("2024-01-02"), "Wells", D(5))]
    assert [g["donation_id"] for g in got[2, 2023]["gifts"]] == list(range(1, 5001))


def test_every_requested_volunteer_has_an_answer(spark):
    t = hand_tables(spark)
    signups = t.event_volunteers.unionByName(frame(spark, "event_volunteers", [
        dict(ev_id=8, event_id=99, volunteer_id=1, hours_volunteered=D(45)), dict(ev_id=9, event_id=1, volunteer_id=50, hours_volunteered=D(1))]))
    asked = spark.createDataFrame([(1,), (1,), (3,), (50,), (None,)], "volunteer_id bigint")
    got = rows(volunteers.requested_history(t.replace(event_volunteers=signups), asked))
    # The hours at an unknown event count for the level; the sign-up itself isn't listed.
    assert got == {(1, 1, "Vi One", "Dig", "2024-02-01", "PRESENT", D(6), "EXPERIENCED"), (1, 3, "Vi One", "Open", "2024-04-01", "ASSIGNED", D(4), "EXPERIENCED"),
                   (3, None, "Va Three", None, None, None, None, "BEGINNER"), (50, None, None, None, None, None, None, "NOT FOUND")}


def test_staffing_gap_includes_events_without_anyone(spark):
    t = hand_tables(spark)
    plans = spark.createDataFrame([(1, 2), (2, 1), (3, None), (99, 5)], "event_id bigint, planned_volunteers bigint")
    signups = t.event_volunteers.unionByName(frame(spark, "event_volunteers", [
        dict(ev_id=8, event_id=1, volunteer_id=1, participation_status="PRESENT"), dict(ev_id=9, event_id=1, volunteer_id=3, participation_status="PRESENT ")]))
    got = rows(volunteers.event_staffing_gap(t.replace(event_plans=plans, event_volunteers=signups)))
    assert got == {(1, "Dig", ts("2024-02-01"), 2, 1, 1), (2, "Open", ts("2024-04-01"), 1, 0, 1)}


def test_updates_replace_whole_rows_in_order(spark, scratch):
    t = hand_tables(spark)
    for name in ("expenses", "projects", "staff"):
        t[name].write.parquet(f"{scratch}/{name}.parquet")
    change = "seq bigint, expense_id bigint, project_id bigint, staff_id bigint, amount decimal(15,2), expense_date timestamp_ntz, category string, description string"
    changes = spark.createDataFrame([
        (1, 1, 1, 1, D(5), None, "first", None), (3, 1, 2, 2, D(10**9), None, "", None), (2, 1, 1, 1, D(7), None, "second", None),
        (4, 1, 1, 1, D(1), None, "é" * 26, None), (5, 1, 99, 1, D(1), None, None, "x" * 301), (6, 1, 99, 1, D(1), None, None, None),
        (7, 2, 1, 99, D(1), None, None, None), (8, 77, 99, 1, D(1), None, "x" * 51, None)], change)
    got = rows(jobs.update_expenses(spark, scratch, changes, f"{scratch}/out"))
    # Far above the project's budget, which binds new expenses only.
    assert got == {(1, 2, 2, D(10**9), None, None, None), (2, 2, 1, D(50), ts("2024-03-05"), None, None)}
    rejected = {r["seq"]: r["error_code"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert rejected == {4: "LENGTH", 5: "LENGTH", 6: "FOREIGN_KEY", 7: "FOREIGN_KEY", 8: "NOT_FOUND"}


def test_removed_rows_take_their_dependants_along(spark, scratch):
    t = hand_tables(spark)
    extra = {
        "staff": [dict(staff_id=9, ngo_id=77, first_name="No", last_name="One")],
        "projects": [dict(project_id=8, ngo_id=1, staff_id=9, name="Led by staff 9"), dict(project_id=9, ngo_id=77, staff_id=9, name="Of no NGO")],
        "ngo_events": [dict(event_id=8, project_id=8, name="x")],
        "event_tasks": [dict(task_id=8, event_id=8, task_name="x"), dict(task_id=9, event_id=99, task_name="x")],
        "event_volunteers": [dict(ev_id=8, event_id=8, volunteer_id=1), dict(ev_id=9, event_id=8, volunteer_id=99)],
        "expenses": [dict(expense_id=8, project_id=1, staff_id=9, amount=D(1))],
    }
    for spec in STORED_TABLES:
        t[spec.name].unionByName(frame(spark, spec.name, extra.get(spec.name, []))).write.parquet(f"{scratch}/{spec.name}.parquet")
    got = rows(jobs.build_consistent_copy(spark, scratch, f"{scratch}/copy"))
    assert got == {("staff", 9, "MISSING"), ("projects", 8, "CASCADE"), ("projects", 9, "MISSING"), ("ngo_events", 8, "CASCADE"), ("event_tasks", 8, "CASCADE"),
                   ("event_tasks", 9, "MISSING"), ("event_volunteers", 8, "CASCADE"), ("event_volunteers", 9, "MISSING"), ("expenses", 8, "CASCADE")}
    copy = read_tables(spark, f"{scratch}/copy")
    for name, spec in SPECS.items():
        assert sorted(map(str, copy[name].collect())) == sorted(map(str, t[name].select(*spec.column_names).collect()))
    assert spark.read.parquet(f"{scratch}/copy/quarantine/projects").filter(F.col("name") == "Of no NGO").count() == 1
    assert jobs.build_consistent_copy(spark, f"{scratch}/copy", f"{scratch}/again").count() == 0
