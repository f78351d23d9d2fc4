"""Reports and metrics on the hand-built tables: values and row order worked out by hand."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from almoner.operators import donors, finance, organisations, volunteers
from tests.fixture import hand_tables


@pytest.fixture(scope="module")
def t(spark):
    return hand_tables(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_ngos(t):
    assert rows(organisations.top_ngos(t), "ngo_name", "total_donations", "total_amount", "avg_donation") == [
        ("Alpha", 4, D("450.00"), D("112.50"))]


def test_skill_ranking_ties_and_null_share(t):
    got = {r["volunteer_id"]: (r["total_hours"], r["rank_in_skill"], r["pct_of_skill_total"])
           for r in volunteers.volunteer_skill_ranking(t).collect()}
    assert got == {1: (D("10.00"), 1, D("100.00")), 2: (D("0.00"), 2, D("0.00")), 3: (D("0.00"), 1, None)}


def test_monthly_trend(t):
    got = rows(donors.monthly_donation_trend(t), "yr", "mo", "monthly_total", "donation_count",
               "cumulative_yearly", "moving_avg_3mo", "growth_rate_pct")
    assert got == [("2024", "01", D("200.00"), 2, D("200.00"), D("200.00"), None),
                   ("2024", "03", D("200.00"), 1, D("400.00"), D("200.00"), D("0.00")),
                   ("2025", "01", D("50.00"), 1, D("50.00"), D("150.00"), D("-75.00"))]


def test_financial_health_both_ways(t):
    reported = {r["project_name"]: r for r in finance.project_financial_health(t).collect()}
    assert (reported["Wells"]["total_donated"], reported["Wells"]["net_balance"],
            reported["Wells"]["funding_pct"]) == (D("300.00"), D("50.00"), D("30.00"))
    assert reported["Books"]["financial_status"] == "DEFICIT" and reported["Books"]["funding_pct"] is None
    assert reported["Meals"]["net_balance"] == D("50.00") and reported["Meals"]["funding_pct"] is None
    true = {r["project_name"]: r for r in finance.project_financial_health(t, corrected=True).collect()}
    assert (true["Wells"]["total_donated"], true["Wells"]["net_balance"], true["Wells"]["funding_pct"]) == (
        D("400.00"), D("150.00"), D("40.00"))


def test_donor_retention(t):
    assert sorted(rows(donors.donor_retention(t), "donor_category", "donor_count", "total_contributed",
                       "avg_contribution")) == [("ONE-TIME", 2, D("250.00"), D("125.00")),
                                                ("REGULAR", 1, D("200.00"), D("200.00"))]


def test_event_coverage_order(t):
    assert rows(volunteers.event_coverage(t), "event_name", "attendance_rate_pct") == [
        ("Open", D("0.00")), ("Dig", D("50.00")), ("Fair", None)]


def test_staff_performance_both_ways(t):
    got = rows(organisations.staff_performance(t), "staff_id", "projects_managed", "total_budget_managed",
               "total_donations_raised", "fundraising_rank")
    assert got == [(1, 4, D("3000.00"), D("400.00"), 1), (2, 1, D("0.00"), D("50.00"), 2), (3, 0, D("0.00"), D("0.00"), 3)]
    got = rows(organisations.staff_performance(t, corrected=True), "staff_id", "projects_managed",
               "total_budget_managed")
    assert got[0] == (1, 2, D("1000.00"))


def test_expense_breakdown_null_category_in_total(t):
    assert rows(finance.expense_breakdown(t), "category", "expense_count", "cat_total", "pct_of_total",
                "avg_expense_amount", "max_single_expense") == [
        ("Supplies", 1, D("250.00"), D("83.33"), D("250.00"), D("250.00"))]


def test_project_skill_quartiles(t):
    assert rows(volunteers.project_skill_quartiles(t), "project_name", "skills", "volunteers_with_skill",
                "total_skill_hours", "skill_quartile") == [("Wells", "Medical", 2, D("10.00"), 1)]


def test_ngo_efficiency_both_ways(t):
    got = {r["ngo_name"]: r for r in organisations.ngo_efficiency(t, as_of="2025-01-01").collect()}
    a = got["Alpha"]
    assert (a["years_active"], a["staff_count"], a["project_count"], a["total_raised"], a["donations_per_staff"],
            a["donations_per_project"]) == (15, 3, 3, D("1350.00"), D("450.00"), D("450.00"))
    b = got["Beta"]
    assert (b["years_active"], b["staff_count"], b["total_raised"], b["donations_per_staff"]) == (None, 0, D("0.00"), None)
    c = {r["ngo_name"]: r for r in organisations.ngo_efficiency(t, as_of="2025-01-01", corrected=True).collect()}
    assert (c["Alpha"]["total_raised"], c["Alpha"]["donations_per_staff"]) == (D("450.00"), D("150.00"))


def test_payment_mix_is_share_of_counts(t):
    got = {(r["donor_type"], r["payment_method"]): r["pct_within_type"] for r in donors.payment_method_mix(t).collect()}
    assert got == {("Firm", "CARD"): D("100.00"), ("Person", "CARD"): D("66.67"), ("Person", "CASH"): D("33.33")}


def test_project_risk_both_ways(t):
    got = {r["name"]: (r["expense_ratio_pct"], r["risk_level"]) for r in finance.project_risk(t).collect()}
    assert got == {"Wells": (D("83.33"), "AT RISK"), "Meals": (D("0.00"), "HEALTHY"), "Books": (None, "HEALTHY")}
    got = {r["name"]: (r["expense_ratio_pct"], r["risk_level"]) for r in finance.project_risk(t, corrected=True).collect()}
    assert got["Wells"] == (D("62.50"), "WATCH")


def test_volunteer_cohorts_null_last(t):
    assert rows(volunteers.volunteer_cohorts(t), "cohort_year", "cumulative_volunteers", "pct_of_total") == [
        ("2023", 1, D("33.33")), ("2024", 2, D("33.33")), (None, 3, D("33.33"))]


def test_donor_pareto_ties_share(t):
    got = rows(donors.donor_pareto(t), "name", "total_donated", "running_total", "cumulative_pct", "pareto_segment")
    by_name = {g[0]: g[1:] for g in got}
    assert by_name["D1"] == (D("200.00"), D("400.00"), D("88.89"), "LONG TAIL")
    assert by_name["D2"] == (D("200.00"), D("400.00"), D("88.89"), "LONG TAIL")
    assert by_name["D4"] == (D("50.00"), D("450.00"), D("100.00"), "LONG TAIL")
    assert [g[0] for g in got] == ["D1", "D2", "D4"]


def test_task_completion(t):
    assert rows(volunteers.task_completion(t), "event_name", "total_tasks", "completed", "in_progress", "pending",
                "completion_rate_pct") == [("Dig", 3, 1, 0, 1, D("33.33")), ("Open", 1, 0, 1, 0, D("0.00"))]


def test_salary_distribution(t):
    got = {r["staff_id"]: (r["avg_salary_in_ngo"], r["diff_from_avg"], r["salary_percentile"])
           for r in organisations.salary_distribution(t).collect()}
    assert got == {1: (D("200.00"), D("-100.00"), 0.0), 2: (D("200.00"), D("100.00"), 0.5), 3: (D("200.00"), None, 1.0)}


def test_seasonal_donations(t):
    assert rows(donors.seasonal_donations(t), "year", "q1", "q2", "q3", "q4", "annual_total") == [
        ("2024", D("400.00"), D("0.00"), D("0.00"), D("0.00"), D("400.00")),
        ("2025", D("50.00"), D("0.00"), D("0.00"), D("0.00"), D("50.00"))]


def test_volunteer_engagement(t):
    assert rows(volunteers.volunteer_engagement(t), "volunteer_id", "engagement_score") == [
        (1, D("5.80")), (2, D("0.30"))]


def test_unfunded_and_impact(t):
    assert rows(finance.unfunded_projects(t), "name", "manager") == [("Books", "Ann Lee")]
    assert rows(organisations.ngo_impact(t), "ngo_name", "project_count", "total_raised", "fundraising_rank") == [
        ("Alpha", 3, D("450.00"), 1), ("Beta", 0, D("0.00"), 2)]


def test_keyed_metrics_unknown_ids(t):
    assert dict(rows(finance.project_donations(t, [1, 99]), "project_id", "total_donations")) == {
        1: D("400.00"), 99: D("0.00")}
    assert dict(rows(volunteers.volunteer_hours(t, [1, 99]), "volunteer_id", "total_hours")) == {
        1: D("10.00"), 99: D("0.00")}
    assert dict(rows(finance.budget_utilization(t, [1, 2, 3, 99]), "project_id", "utilization_pct")) == {
        1: D("25.00"), 2: D("0.00"), 3: D("0.00"), 99: D("0.00")}
    report = {r["project_id"]: r for r in finance.project_financial_report(t, [1, 2, 99]).collect()}
    assert (report[1]["net_balance"], report[1]["status"]) == (D("150.00"), "PROFITABLE")
    assert report[2]["status"] == "DEFICIT" and report[99]["found"] is False and report[99]["net_balance"] is None
    assert dict(rows(finance.project_balance_report(t, [2]), "project_id", "status")) == {2: "NEGATIVE BALANCE"}
    assert dict(rows(finance.project_balance(t, [99]), "project_id", "balance")) == {99: None}
    assert dict(rows(organisations.ngo_total_raised(t, [1, 2, 99]), "ngo_id", "total_raised")) == {
        1: D("450.00"), 2: D("0.00"), 99: None}
    assert dict(rows(organisations.ngo_volunteer_count(t, [1, 2, 99]), "ngo_id", "volunteer_count")) == {
        1: 2, 2: 0, 99: 0}
    summary = {r["ngo_id"]: r for r in organisations.ngo_summary(t, [1, 99]).collect()}
    assert summary[1]["unique_volunteers"] == 2 and summary[99]["found"] is False


def test_volunteer_status_and_history(t):
    assert dict(rows(volunteers.volunteer_status(t, [1, 3, 99]), "volunteer_id", "status")) == {
        1: "ACTIVE", 3: "BEGINNER", 99: "NOT FOUND"}
    history = rows(volunteers.volunteer_history(t, [1, 3]).orderBy("volunteer_id", "event_date"),
                   "volunteer_id", "event_name", "event_date", "status")
    assert history == [(1, "Dig", "2024-02-01", "ACTIVE"), (1, "Open", "2024-04-01", "ACTIVE"),
                       (3, None, None, "BEGINNER")]


def test_event_roster_null_hours_first(t):
    roster = volunteers.event_roster(t, [1]).orderBy(F.col("hours_volunteered").desc_nulls_first())
    assert rows(roster, "volunteer_id") == [(2,), (1,)]


def test_over_budget_and_payroll(t):
    assert rows(finance.over_budget_projects(t), "name", "deficit", "over_budget_count") == [("Books", D("50.00"), 1)]
    got = rows(organisations.staff_payroll(t, [1, 2]), "ngo_id", "staff_id", "total_staff", "total_payroll",
               "avg_salary")
    assert got == [(1, 3, 3, D("400.00"), D("133.33")), (1, 2, 3, D("400.00"), D("133.33")),
                   (1, 1, 3, D("400.00"), D("133.33")), (2, None, 0, D("0.00"), None)]


def test_top_donors_and_tiers(t):
    assert rows(donors.top_donors_cumulative(t), "name", "cumulative") == [
        ("D1", D("200.00")), ("D2", D("400.00")), ("D4", D("450.00"))]
    assert rows(donors.donor_tiers(t), "position", "name", "category", "donors_processed") == [
        (1, "D1", "BRONZE", 3), (2, "D2", "BRONZE", 3), (3, "D4", "BRONZE", 3)]
    assert rows(donors.donor_tiers(t, n=None), "position", "name") == [(1, "D1"), (2, "D2"), (3, "D4")]


def test_monthly_expense_change(t):
    assert rows(finance.monthly_expense_change(t), "month", "change") == [
        ("2024-01", D("250.00")), ("2024-03", D("-200.00"))]


def test_donor_gift_cohorts_count_each_donor_once_per_year(spark, t):
    # Made-up gifts: donor 1 gives three times in 2022 and again in 2024
    # (none in 2023); donor 2 starts in 2023; a gift without a date or a
    # donor counts for nobody.
    from tests.fixture import frame, ts
    gifts = [dict(donation_id=i, donor_id=d, project_id=1, donation_date=ts(day), amount=D("10"))
             for i, (d, day) in enumerate([(1, "2022-01-01"), (1, "2022-06-01"), (1, "2022-12-31"),
                                           (1, "2024-03-01"), (2, "2023-05-05"), (2, None), (None, "2021-01-01"),
                                           (3, "2022-02-02")], start=1)]
    got = rows(donors.donor_gift_cohorts(t.replace(donation=frame(spark, "donation", gifts))),
               "cohort_year", "gift_year", "years_since", "cohort_donors", "active_donors", "retention_pct")
    assert got == [(2022, 2022, 0, 2, 2, D("100.00")), (2022, 2024, 2, 2, 1, D("50.00")),
                   (2023, 2023, 0, 1, 1, D("100.00"))]
