"""Gift tracing, forecasts, donor merges, invitations, NGO packages and the two browse pages, on
hand-worked rows. All names, contacts and amounts are made up."""

import datetime as dt
from decimal import Decimal as D

from almoner.operators import donors, finance, volunteers
from almoner.plans import jobs, reports
from almoner.schema import SPECS, STORED_TABLES
from almoner.sources.tables import read_tables
from tests.fixture import frame, hand_tables, ts


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def store(spark, tables, folder) -> str:
    for spec in STORED_TABLES:
        tables[spec.name].write.parquet(f"{folder}/{spec.name}.parquet")
    return folder


def test_gifts_pay_for_expenses_cent_by_cent(spark):
    def gift(i, day, amount, project=1):
        return dict(donation_id=i, donor_id=i * 10, project_id=project, donation_date=ts(day), amount=amount and D(amount))

    def cost(i, day, amount, project=1):
        return dict(expense_id=i, project_id=project, staff_id=1, expense_date=ts(day), amount=amount and D(amount), category=f"c{i}")

    t = hand_tables(spark).replace(
        donation=frame(spark, "donation", [
            gift(2, "2024-01-01", "50"), gift(1, "2024-01-02", "100"), gift(3, "2024-01-01 09:00:00", "30"),
            gift(4, None, "900"), gift(5, "2023-01-01", "-5"), gift(6, "2023-01-01", None), gift(7, "2024-01-01", "10", 77), gift(8, "2024-01-01", "5", 2)]),
        expenses=frame(spark, "expenses", [
            cost(1, "2023-05-01", "80"), cost(2, "2024-05-01", "20.01"), cost(3, "2024-05-02", "-7"), cost(4, "2024-01-01", "25", 77)]))
    assert rows(finance.trace_gifts_to_expenses(t)) == {
        # Gifts 2 and 3 end where expense 1 does; gift 1 has 79.99 left and project 77 still owes 15.
        (1, 2, 1, 20, "c1", D("50.00")), (1, 3, 1, 30, "c1", D("30.00")), (1, 1, 2, 10, "c2", D("20.01")), (77, 7, 4, 70, "c4", D("10.00"))}


def test_forecast_learns_from_earlier_years_only(spark):
    def gifts(year, each, amount):
        return [dict(donation_id=year * 1000 + m * 10 + i, donor_id=1, project_id=1, donation_date=ts(f"{year}-{m:02d}-15"), amount=D(amount))
                for m in range(1, 13) for i in range(each)]

    t = hand_tables(spark)
    past = gifts(2023, 1, "10") + gifts(2024, 4, "20")
    before = donors.forecast_monthly_gifts(t.replace(donation=frame(spark, "donation", past)), 2025).collect()
    after = donors.forecast_monthly_gifts(t.replace(donation=frame(spark, "donation", past + gifts(2025, 7, "90"))), 2025).collect()
    assert [r.month for r in after] == [f"{y}-{m:02d}" for y in (2025, 2026) for m in range(1, 13)]
    # 48 gifts weigh twice as much as 12: 36 a year, 3 a month, of 18 each.
    assert [(r.expected_gifts, r.expected_amount, r.actual_gifts) for r in after[:12]] == [(3.0, 54.0, 7)] * 12
    assert [r[:3] for r in before[:12]] == [r[:3] for r in after[:12]]
    assert all(r.expected_gifts > 4 and r.actual_gifts is None for r in after[12:])


def test_forecast_without_gifts(spark):
    got = donors.forecast_monthly_gifts(hand_tables(spark).replace(donation=frame(spark, "donation", [])), 2025).collect()
    assert [tuple(r)[1:] for r in got] == [(0.0, None, 0)] * 12 + [(0.0, None, None)] * 12


def test_forecast_is_close_to_the_past_year(spark, data_dir):
    year = reports.forecast_monthly_gifts(spark, str(data_dir / "sf0.1")).where("actual_gifts IS NOT NULL").collect()
    assert sum(abs(r.expected_gifts - r.actual_gifts) for r in year) <= 0.1 * sum(r.actual_gifts for r in year)


def test_donors_merge_over_several_steps(spark, scratch):
    people = [(1, "A@x.test", None), (2, "a@X.test", "5"), (3, None, "5"), (4, "b@x.test", "6"), (5, None, None), (6, None, None), (7, "b@x.test", "7"), (8, "c@x.test", "7")]
    records = frame(spark, "donor", [dict(donor_id=i, name="Same", email=e, phone=p) for i, e, p in people])
    given = [1, 2, 3, 3, 8, 6, 99]
    donation = frame(spark, "donation", [dict(donation_id=i, donor_id=d, project_id=1, amount=D(1)) for i, d in enumerate(given)])
    folder = store(spark, hand_tables(spark).replace(donor=records, donation=donation), f"{scratch}/in")
    got = rows(jobs.merge_duplicate_donors(spark, folder, out_dir=f"{scratch}/out"))
    assert got == {(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 4, 1), (7, 4, 1), (8, 4, 1), (5, 5, 0), (6, 6, 1)}

    kept, archive, moved = (spark.read.parquet(f"{scratch}/out/{n}") for n in ("donor", "archive", "donation"))
    assert rows(kept.unionByName(archive)) == rows(records) and {r.donor_id for r in kept.collect()} == {1, 4, 5, 6}
    assert sorted(r.donor_id for r in moved.collect()) == [1, 1, 1, 1, 4, 6, 99]
    again = donors.same_donors(kept).where("donor_id <> kept_donor_id")
    assert again.count() == 0


def test_invitations_pass_over_those_signed_up(spark):
    t = hand_tables(spark)
    events = [dict(event_id=i, project_id=p, name="e", event_date=ts(day)) for i, p, day in
              [(1, 1, "2024-01-01"), (2, 1, "2024-02-01"), (3, 1, "2025-01-01"), (4, 1, "2025-06-01"), (5, 2, "2025-06-01"), (6, 1, "2025-07-01")]]
    came = [(1, 1), (2, 1), (1, 2), (2, 3), (1, 3), (1, 99), (1, 1)]
    signups = [dict(ev_id=i, event_id=e, volunteer_id=v, participation_status="PRESENT") for i, (e, v) in enumerate(came)]
    signups += [dict(ev_id=50, event_id=3, volunteer_id=1, participation_status="ABSENT")]
    plans = spark.createDataFrame([(3, 2), (4, 50), (5, 9), (6, None)], "event_id bigint, planned_volunteers bigint")
    got = rows(volunteers.event_invitations(t.replace(
        ngo_events=frame(spark, "ngo_events", events), event_volunteers=frame(spark, "event_volunteers", signups), event_plans=plans), "2025-01-01"))
    # Event 3 has one place left and volunteer 1 already; event 4 takes everyone there is; project 2 has no candidates.
    assert got == {(3, 1, 3, None, 2), (4, 1, 1, None, 2), (4, 2, 3, None, 2), (4, 3, 2, None, 1)}


def test_packages_resolve_their_references(spark, scratch):
    t = hand_tables(spark)
    projects = [dict(project_id=1, ngo_id=1, staff_id=1, name="Wells"), dict(project_id=2, ngo_id=2, staff_id=1, name="Books"), dict(project_id=3, ngo_id=9, staff_id=2, name="Lost")]
    folder = store(spark, t.replace(projects=frame(spark, "projects", projects)), f"{scratch}/in")
    got = {(r.ngo_id, r.table_name): r.row_count for r in jobs.export_ngo_data(spark, folder, f"{scratch}/out").collect()}
    # Staff 1 works for NGO 1 and manages a project of NGO 2, so both packages have them.
    assert {name: (got[1, name], got[2, name]) for _, name in got} == {
        "ngo": (1, 1), "staff": (3, 1), "projects": (1, 1), "donor": (2, 0), "donation": (3, 0), "expenses": (1, 1),
        "ngo_events": (2, 1), "event_tasks": (4, 0), "event_volunteers": (3, 0), "volunteer": (2, 0)}
    given = read_tables(spark, folder)
    for spec in STORED_TABLES:
        for column, parent in spec.references:
            if (spec.name, column) == ("staff", "ngo_id"):
                continue
            key = SPECS[parent].key
            mine, theirs = (spark.read.parquet(f"{scratch}/out/{n}") for n in (spec.name, parent))
            resolved = mine.join(given[parent].select(given[parent][key].alias(column)), column, "left_semi")
            inside = theirs.select("package_ngo_id", theirs[key].alias(column))
            assert resolved.join(inside, ["package_ngo_id", column], "left_anti").count() == 0


def test_expense_page(spark):
    t = hand_tables(spark)
    spent = [dict(expense_id=i, project_id=p, staff_id=s, amount=D(5), expense_date=ts(day), category=c) for i, p, s, day, c in [
        (1, 1, 1, "2024-01-01", "Food"), (2, 1, 99, "2024-01-31 23:00:00", "Food"), (3, 1, 1, "2024-02-01", "Food"),
        (4, 1, 1, "2024-01-05", "food"), (5, 2, 1, "2024-01-05", "Food"), (6, 1, 1, None, "Food")]]
    got = finance.search_expenses(t.replace(expenses=frame(spark, "expenses", spent)), 1, "Food", "2024-01-01", "2024-02-01")
    assert rows(got) == {(1, 1, "Wells", 1, "Ann Lee", D("5.00"), dt.datetime(2024, 1, 1), "Food", None),
                         (2, 1, "Wells", 99, None, D("5.00"), dt.datetime(2024, 1, 31, 23), "Food", None)}


def test_participation_page(spark):
    t = hand_tables(spark)
    assert rows(volunteers.search_participation(t, "PRESENT", "2024-02-01", "2024-03-01", "DI")) == {
        (1, 1, "Dig", dt.datetime(2024, 2, 1), 1, "Vi One", "PRESENT", D("6.00"))}
    assert rows(volunteers.search_participation(t, "PRESENT", "2024-01-01", "2024-02-01", "di")) == set()
