"""Every report and keyed metric as a function of (spark, folder).

``folder`` holds the tables as ``<name>.parquet``. Each function reads only
the tables its plan needs and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions import parse
from almoner.operators import donors, finance, integrity, organisations, rules, volunteers
from almoner.sources.intake import distinct_messages
from almoner.sources.tables import Tables, read_tables

# Reference day for ages in years.
AS_OF_DAY = "2025-12-31"
# The year whose events are still to be staffed and whose gifts test the forecast.
PLANNED_YEAR = 2025


def _bundle(spark: SparkSession, folder: str, tables: Tables | None) -> Tables:
    """The bundle a caller passed (with its shared aggregates), else the folder's tables."""
    return read_tables(spark, folder) if tables is None else tables


def top_ngos(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """The five NGOs that received the most donation money."""
    return organisations.top_ngos(_bundle(spark, folder, tables))

def volunteer_skill_ranking(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Volunteer hours ranked within each skills label."""
    return volunteers.volunteer_skill_ranking(_bundle(spark, folder, tables))

def monthly_donation_trend(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Monthly donation totals, running yearly sum, moving average and growth."""
    return donors.monthly_donation_trend(_bundle(spark, folder, tables))

def project_financial_health(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Project finance with distinct-amount sums, as originally reported."""
    return finance.project_financial_health(_bundle(spark, folder, tables))

def project_financial_health_corrected(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Project finance with true sums."""
    return finance.project_financial_health(_bundle(spark, folder, tables), corrected=True)

def donor_retention(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Donors grouped by gift count."""
    return donors.donor_retention(_bundle(spark, folder, tables))

def event_coverage(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Sign-ups, hours and attendance per event."""
    return volunteers.event_coverage(_bundle(spark, folder, tables))

def staff_performance(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Staff fundraising, with projects repeated per donation as originally reported."""
    return organisations.staff_performance(_bundle(spark, folder, tables))

def staff_performance_corrected(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Staff fundraising with true project counts and budgets."""
    return organisations.staff_performance(_bundle(spark, folder, tables), corrected=True)

def expense_breakdown(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Expenses per category."""
    return finance.expense_breakdown(_bundle(spark, folder, tables))

def project_skill_quartiles(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Skills labels per project in hour quartiles."""
    return volunteers.project_skill_quartiles(_bundle(spark, folder, tables))

def ngo_efficiency(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """NGO efficiency with money repeated per staff member, as originally reported."""
    return organisations.ngo_efficiency(_bundle(spark, folder, tables), as_of=AS_OF_DAY)

def ngo_efficiency_corrected(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """NGO efficiency with true money raised."""
    return organisations.ngo_efficiency(_bundle(spark, folder, tables), as_of=AS_OF_DAY, corrected=True)

def payment_method_mix(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Donations per donor type and payment method."""
    return donors.payment_method_mix(_bundle(spark, folder, tables))

def project_risk(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Project risk on distinct-amount sums, as originally reported."""
    return finance.project_risk(_bundle(spark, folder, tables))

def project_risk_corrected(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Project risk on true sums."""
    return finance.project_risk(_bundle(spark, folder, tables), corrected=True)

def volunteer_cohorts(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Volunteer registrations per year."""
    return volunteers.volunteer_cohorts(_bundle(spark, folder, tables))

def donor_pareto(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Pareto view of donors."""
    return donors.donor_pareto(_bundle(spark, folder, tables))

def task_completion(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Task status counts per event."""
    return volunteers.task_completion(_bundle(spark, folder, tables))

def salary_distribution(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Salaries against the NGO average."""
    return organisations.salary_distribution(_bundle(spark, folder, tables))

def seasonal_donations(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Donations per year and quarter."""
    return donors.seasonal_donations(_bundle(spark, folder, tables))

def volunteer_engagement(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """The twenty most engaged volunteers."""
    return volunteers.volunteer_engagement(_bundle(spark, folder, tables))

def unfunded_projects(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Projects without any donation."""
    return finance.unfunded_projects(_bundle(spark, folder, tables))

def ngo_impact(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """NGO project counts and money raised, ranked."""
    return organisations.ngo_impact(_bundle(spark, folder, tables))

def project_donations(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Donation money per project."""
    return finance.project_donations(_bundle(spark, folder, tables))

def volunteer_hours(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Hours per volunteer."""
    return volunteers.volunteer_hours(_bundle(spark, folder, tables))

def budget_utilization(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Spending as a percentage of budget per project."""
    return finance.budget_utilization(_bundle(spark, folder, tables))

def project_financial_report(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Financial report per project."""
    return finance.project_financial_report(_bundle(spark, folder, tables))

def ngo_total_raised(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Money raised per NGO."""
    return organisations.ngo_total_raised(_bundle(spark, folder, tables))

def ngo_volunteer_count(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Distinct volunteers per NGO."""
    return organisations.ngo_volunteer_count(_bundle(spark, folder, tables))

def ngo_summary(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """NGO summary: money raised and volunteers."""
    return organisations.ngo_summary(_bundle(spark, folder, tables))

def project_balance(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Donations minus expenses per project."""
    return finance.project_balance(_bundle(spark, folder, tables))

def project_balance_report(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Balance report per project."""
    return finance.project_balance_report(_bundle(spark, folder, tables))

def volunteer_status(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Experience level per volunteer."""
    return volunteers.volunteer_status(_bundle(spark, folder, tables))

def volunteer_history(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Sign-up history per volunteer."""
    return volunteers.volunteer_history(_bundle(spark, folder, tables))

def event_roster(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Volunteers signed up per event."""
    return volunteers.event_roster(_bundle(spark, folder, tables))

def over_budget_projects(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Projects that spent more than their budget."""
    return finance.over_budget_projects(_bundle(spark, folder, tables))

def staff_payroll(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Staff, payroll and average salary per NGO."""
    return organisations.staff_payroll(_bundle(spark, folder, tables))

def top_donors_cumulative(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """The ten largest donors with a running total."""
    return donors.top_donors_cumulative(_bundle(spark, folder, tables))

def monthly_expense_change(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Monthly expenses and change from the month before."""
    return finance.monthly_expense_change(_bundle(spark, folder, tables))

def donor_tiers(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """The ten largest donors in value tiers."""
    return donors.donor_tiers(_bundle(spark, folder, tables))

def project_finance_dashboard(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """One finance row per project."""
    return finance.project_finance_dashboard(_bundle(spark, folder, tables))

def ngo_scorecard(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """One scorecard row per NGO."""
    return organisations.ngo_scorecard(_bundle(spark, folder, tables))

def volunteer_profile(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """One profile row per volunteer."""
    return volunteers.volunteer_profile(_bundle(spark, folder, tables))

def donor_segments(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Retention, tier and Pareto segment per donor."""
    return donors.donor_segments(_bundle(spark, folder, tables))

def orphan_references(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Stored rows whose parent row is missing."""
    return integrity.orphan_references(_bundle(spark, folder, tables))

def approx_ngo_volunteer_reach(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Estimated distinct volunteers per NGO."""
    return organisations.approx_ngo_volunteer_reach(_bundle(spark, folder, tables))

def approx_project_skill_volunteers(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Estimated distinct volunteers per project and skills label."""
    return volunteers.approx_project_skill_volunteers(_bundle(spark, folder, tables))

def duplicate_signups(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Sign-up pairs stored more than once."""
    return volunteers.duplicate_signups(_bundle(spark, folder, tables))


# Parameters of the browse pages' default views.
VOLUNTEER_SEARCH = {"skills": "Medical", "availability": "Weekends", "search": "ka"}
DONATION_SEARCH = {"payment_method": "Credit Card", "status": "RECEIVED",
                   "date_from": "2024-01-01", "date_to": "2025-01-01"}
# Load time used for insert defaults.
LOAD_TIME = "2026-01-01 00:00:00"


def search_volunteers(spark: SparkSession, folder: str, tables: Tables | None = None, **params: str) -> DataFrame:
    """Volunteer browse page: skills, availability and name search."""
    return volunteers.search_volunteers(_bundle(spark, folder, tables), **(params or VOLUNTEER_SEARCH))


def search_donations(spark: SparkSession, folder: str, tables: Tables | None = None, **params: str) -> DataFrame:
    """Donation browse page: payment method, status and date range."""
    return donors.search_donations(_bundle(spark, folder, tables), **(params or DONATION_SEARCH))


def search_expenses(spark: SparkSession, folder: str, tables: Tables | None = None, **params: str) -> DataFrame:
    """Expense browse page: project, category and date range."""
    chosen = params or {"project_id": 1, "category": "Supplies", "start": "2020-01-01", "end": "2025-01-01"}
    return finance.search_expenses(_bundle(spark, folder, tables), **chosen)


def search_participation(spark: SparkSession, folder: str, tables: Tables | None = None, **params: str) -> DataFrame:
    """Participation browse page: status, event date range and event name."""
    chosen = params or {"status": "PRESENT", "start": "2024-01-01", "end": "2025-01-01", "search": "cleanup"}
    return volunteers.search_participation(_bundle(spark, folder, tables), **chosen)


def check_donation_amount(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """The amount rule over the upload's messages whose amount conforms (or is empty)."""
    intake = distinct_messages(_bundle(spark, folder, tables).donation_intake)
    cleaned = intake.select("seq", parse.clean(F.col("amount")).alias("amount"))
    amount, ok = parse.parse_decimal(F.col("amount"), 15, 2)
    batch = cleaned.select("seq", amount.alias("amount"), ok.alias("_ok")).where("_ok").drop("_ok")
    return rules.check_donation_amount(batch)


def default_registration_date(spark: SparkSession, folder: str, as_of: str = LOAD_TIME, tables: Tables | None = None) -> DataFrame:
    """The volunteer table taken as a batch of inserts, with the registration default."""
    v = _bundle(spark, folder, tables).volunteer.select("volunteer_id", "registration_date")
    return rules.default_registration_date(v, as_of)


def default_donation_fields(spark: SparkSession, folder: str, as_of: str = LOAD_TIME, tables: Tables | None = None) -> DataFrame:
    """The donation table taken as a batch of inserts, with the status and date defaults."""
    d = _bundle(spark, folder, tables).donation.select("donation_id", "amount", "status", "donation_date")
    return rules.default_donation_fields(d, as_of).select("donation_id", "status", "donation_date")


def check_duplicate_registration(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """The duplicate rule over sign-up requests with known event and volunteer."""
    t = _bundle(spark, folder, tables)
    r = (t.signup_requests.dropDuplicates(["seq"]).select("seq", "event_id", "volunteer_id")
         .join(t.ngo_events.select("event_id"), "event_id", "left_semi")
         .join(t.volunteer.select("volunteer_id"), "volunteer_id", "left_semi"))
    return rules.check_duplicate_registration(t, r).select("seq", "event_id", "volunteer_id", "error_code")


def check_intake_keys(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Key flags of the donation upload: missing, already stored or repeated."""
    t = _bundle(spark, folder, tables)
    return integrity.check_intake_keys(t, t.donation_intake)


def project_expense_categories(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Spending per project and category, with the category's share."""
    return finance.project_expense_categories(_bundle(spark, folder, tables))


def donor_lapse(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Donors whose last gift is more than a year old at the reference day."""
    return donors.donor_lapse(_bundle(spark, folder, tables), as_of=AS_OF_DAY)


def volunteer_no_shows(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Volunteers who miss most of the events they sign up for."""
    return volunteers.volunteer_no_shows(_bundle(spark, folder, tables))


def donor_gift_cohorts(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Donors by the year of their first gift, with how many give in each later year."""
    return donors.donor_gift_cohorts(_bundle(spark, folder, tables))

def project_cash_shortfalls(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Projects that had at some time spent more than they had received."""
    return finance.project_cash_shortfalls(_bundle(spark, folder, tables))

def ngo_annual_statement(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Money, events and volunteers of every NGO by year."""
    return organisations.ngo_annual_statement(_bundle(spark, folder, tables))

def donor_year_statements(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Every donor's gifts by year, as statements to send."""
    return donors.donor_year_statements(_bundle(spark, folder, tables))

def event_staffing_gap(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Events with fewer volunteers than planned."""
    return volunteers.event_staffing_gap(_bundle(spark, folder, tables))

def requested_volunteer_history(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """History and level of everyone who asks to join an event."""
    t = _bundle(spark, folder, tables)
    return volunteers.requested_history(t, t.signup_requests.select("volunteer_id"))

def trace_gifts_to_expenses(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Which expenses each gift paid for, to report back to donors."""
    return finance.trace_gifts_to_expenses(_bundle(spark, folder, tables))

def event_invitations(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Whom to invite to coming events that lack volunteers."""
    return volunteers.event_invitations(_bundle(spark, folder, tables), as_of=f"{PLANNED_YEAR}-01-01")

def forecast_monthly_gifts(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Gifts and money expected by month, with a test on the past year."""
    return donors.forecast_monthly_gifts(_bundle(spark, folder, tables), tested_year=PLANNED_YEAR)
