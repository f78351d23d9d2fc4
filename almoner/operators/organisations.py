"""NGO and staff reports: fundraising, efficiency, payroll, reach and rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.exprs import div_round, full_name, shape
from almoner.operators import ordered, rollups
from almoner.operators.keys import IdSet, requested
from almoner.operators.spread import deal
from almoner.sources.tables import Tables

def _zero_money():
    return F.lit(0).cast("decimal(25,2)")


def top_ngos(t: Tables, n: int = 5) -> DataFrame:
    """The n NGOs with the most donation money through their projects (NULL
    totals first), with gift count, total and average gift."""
    per_project = rollups.donations_by_project(t).join(t.projects.select("project_id", "ngo_id"), "project_id")
    per_ngo = (per_project.groupBy("ngo_id")
               .agg(F.sum("donation_rows").alias("total_donations"), F.sum("donated").alias("total_amount"),
                    F.sum("amount_rows").alias("_amounts"))
               .join(t.ngo.select("ngo_id", F.col("name").alias("ngo_name")), "ngo_id")
               .withColumn("avg_donation", div_round("total_amount", "_amounts")))
    top = per_ngo.orderBy(F.col("total_amount").desc_nulls_first(), "ngo_id").limit(n)
    return shape(top, "ngo_id bigint, ngo_name string, total_donations bigint, total_amount decimal(25,2), "
                      "avg_donation decimal(25,2)").orderBy(F.col("total_amount").desc_nulls_first(), "ngo_id")


def staff_performance(t: Tables, corrected: bool = False) -> DataFrame:
    """Per staff member of a known NGO: projects and budget managed, donations
    raised and a dense rank by money raised.

    By default a project counts once per donation row (at least once), as the
    original report's join did; ``corrected=True`` counts each project once.
    """
    per_project = t.projects.select("project_id", "staff_id", "budget").join(
        rollups.donations_by_project(t).select("project_id", "donation_rows", "donated"), "project_id", "left")
    w = (F.lit(1) if corrected else F.greatest(F.coalesce("donation_rows", F.lit(0)), F.lit(1))).cast("bigint")
    per_staff = per_project.groupBy("staff_id").agg(
        F.sum(w).alias("projects_managed"),
        F.sum(F.col("budget") * w.cast("decimal(19,0)")).alias("total_budget_managed"),
        F.sum("donated").alias("total_donations_raised"))
    staff = (t.staff.select("staff_id", "ngo_id", full_name().alias("staff_name"), "role")
             .join(t.ngo.select("ngo_id", F.col("name").alias("ngo_name")), "ngo_id")
             .join(per_staff, "staff_id", "left")
             .select("staff_id", "staff_name", "role", "ngo_name",
                     F.coalesce("projects_managed", F.lit(0)).alias("projects_managed"),
                     F.coalesce("total_budget_managed", F.lit(0)).alias("total_budget_managed"),
                     F.coalesce("total_donations_raised", _zero_money()).alias("total_donations_raised")))
    ranked = ordered.rank_desc(staff, "total_donations_raised", "fundraising_rank", dense=True)
    budget_type = "decimal(25,2)" if corrected else "decimal(38,2)"
    return shape(ranked, f"staff_id bigint, staff_name string, role string, ngo_name string, "
                         f"projects_managed bigint, total_budget_managed {budget_type}, "
                         f"total_donations_raised decimal(25,2), fundraising_rank int").orderBy(
        "fundraising_rank", "staff_id")


def _ngo_counts(t: Tables) -> DataFrame:
    staff = t.staff.groupBy("ngo_id").agg(F.count(F.lit(1)).alias("staff_count"),
                                          F.sum(F.coalesce("salary", F.lit(0))).alias("payroll"))
    projects = t.projects.groupBy("ngo_id").agg(F.count(F.lit(1)).alias("project_count"))
    return (t.ngo.select("ngo_id", "name", "founded_date")
            .join(staff, "ngo_id", "left").join(projects, "ngo_id", "left")
            .join(rollups.ngo_raised(t), "ngo_id", "left")
            .select("ngo_id", "name", "founded_date",
                    F.coalesce("staff_count", F.lit(0)).alias("staff_count"),
                    F.coalesce("payroll", F.lit(0).cast("decimal(22,2)")).alias("total_payroll"),
                    F.coalesce("project_count", F.lit(0)).alias("project_count"),
                    F.coalesce("raised", _zero_money()).alias("raised")))


def ngo_efficiency(t: Tables, as_of: str | dt.datetime = "2025-12-31", corrected: bool = False) -> DataFrame:
    """Per NGO: years active at ``as_of``, staff and project counts, money
    raised and money per staff member and per project.

    By default money raised is multiplied by the staff count (at least 1), as
    the original report's join did; ``corrected=True`` gives the true total.
    """
    c = _ngo_counts(t)
    raised = F.col("raised")
    if not corrected:
        raised = raised * F.greatest(F.col("staff_count"), F.lit(1)).cast("decimal(19,0)")
    out = c.withColumn("total_raised", raised).select(
        "ngo_id", F.col("name").alias("ngo_name"), "founded_date",
        (F.year(F.lit(str(as_of)).cast("timestamp_ntz")) - F.year("founded_date")).alias("years_active"),
        "staff_count", "project_count", "total_raised",
        div_round("total_raised", "staff_count").alias("donations_per_staff"),
        div_round("total_raised", "project_count").alias("donations_per_project"))
    money = "decimal(25,2)" if corrected else "decimal(38,2)"
    return shape(out, f"ngo_id bigint, ngo_name string, founded_date timestamp_ntz, years_active int, "
                      f"staff_count bigint, project_count bigint, total_raised {money}, "
                      f"donations_per_staff {money}, donations_per_project {money}").orderBy(
        F.col("donations_per_staff").desc_nulls_last(), "ngo_id")


def _rank_ngos(df: DataFrame) -> DataFrame:
    # NGOs are a fixed dimension (about a thousand rows), so a plain
    # whole-table window is the cheapest exact rank.
    return df.withColumn("fundraising_rank", F.rank().over(Window.orderBy(F.col("total_raised").desc())))


def ngo_impact(t: Tables) -> DataFrame:
    """Every NGO's project count and true total raised, ranked with gaps."""
    c = _ngo_counts(t).select("ngo_id", F.col("name").alias("ngo_name"), "project_count",
                              F.col("raised").alias("total_raised"))
    return shape(_rank_ngos(c), "ngo_id bigint, ngo_name string, project_count bigint, "
                                "total_raised decimal(25,2), fundraising_rank int").orderBy("fundraising_rank",
                                                                                           "ngo_id")


def ngo_scorecard(t: Tables) -> DataFrame:
    """One row per NGO: staff, payroll, projects, money raised, distinct
    volunteers reached and fundraising rank."""
    reach = rollups.ngo_volunteers(t).groupBy("ngo_id").agg(F.count(F.lit(1)).alias("unique_volunteers"))
    c = (_ngo_counts(t).join(reach, "ngo_id", "left")
         .select("ngo_id", "name", "staff_count", "total_payroll", "project_count",
                 F.col("raised").alias("total_raised"),
                 F.coalesce("unique_volunteers", F.lit(0)).alias("unique_volunteers")))
    return shape(_rank_ngos(c), "ngo_id bigint, name string, staff_count bigint, total_payroll decimal(22,2), "
                                "project_count bigint, total_raised decimal(25,2), unique_volunteers bigint, "
                                "fundraising_rank int").orderBy("fundraising_rank", "ngo_id")


def salary_distribution(t: Tables) -> DataFrame:
    """Each staff member of a known NGO: salary against the NGO's rounded
    average and the percent rank of the salary inside the NGO (NULL highest)."""
    staff = t.staff.join(t.ngo.select("ngo_id", F.col("name").alias("ngo_name")), "ngo_id")
    per_ngo = staff.groupBy("ngo_id").agg(
        div_round(F.sum("salary"), F.count("salary")).alias("avg_salary_in_ngo"),
        F.count(F.lit(1)).alias("_n"))
    per_ngo = per_ngo.select(F.col("ngo_id").alias("_ngo"), "avg_salary_in_ngo", "_n")
    # Rank by counting lower salaries per NGO, so an NGO with very many staff
    # is not one window partition.
    ranked = ordered.rank_asc(staff, "salary", "_r", partition_by=["ngo_id"])
    out = ranked.join(per_ngo, F.col("ngo_id") == F.col("_ngo")).select(
        "staff_id", "ngo_name", "role", full_name().alias("staff_name"), "salary", "avg_salary_in_ngo",
        (F.col("salary") - F.col("avg_salary_in_ngo")).alias("diff_from_avg"),
        F.when(F.col("_n") > 1, (F.col("_r") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0)).alias(
            "salary_percentile"))
    return shape(out, "staff_id bigint, ngo_name string, role string, staff_name string, salary decimal(12,2), "
                      "avg_salary_in_ngo decimal(16,2), diff_from_avg decimal(17,2), salary_percentile double"
                 ).orderBy("ngo_name", F.col("salary").desc_nulls_first(), "staff_id")


def staff_payroll(t: Tables, ids: IdSet = None) -> DataFrame:
    """Staff of each requested NGO by salary with head count, payroll (NULL
    salary as 0) and average; an NGO without staff keeps one row of zeros."""
    keys = requested(t, ids, "ngo", "ngo_id").join(t.ngo.select("ngo_id"), "ngo_id", "left_semi")
    staff = t.staff.select("ngo_id", "staff_id", full_name().alias("staff_name"), "role", "salary")
    totals = staff.groupBy("ngo_id").agg(F.count(F.lit(1)).alias("total_staff"),
                                         F.sum(F.coalesce("salary", F.lit(0))).alias("total_payroll"))
    out = (keys.join(staff, "ngo_id", "left").join(totals, "ngo_id", "left")
           .select("ngo_id", "staff_id", "staff_name", "role", "salary",
                   F.coalesce("total_staff", F.lit(0)).alias("total_staff"),
                   F.coalesce("total_payroll", F.lit(0)).alias("total_payroll"),
                   div_round("total_payroll", "total_staff").alias("avg_salary")))
    return shape(out, "ngo_id bigint, staff_id bigint, staff_name string, role string, salary decimal(12,2), "
                      "total_staff bigint, total_payroll decimal(22,2), avg_salary decimal(22,2)").orderBy(
        "ngo_id", F.col("salary").desc_nulls_first(), "staff_id")


def ngo_total_raised(t: Tables, ids: IdSet = None) -> DataFrame:
    """Money raised per requested NGO through its projects; 0 if none, NULL for unknown ids."""
    keys = requested(t, ids, "ngo", "ngo_id")
    known = t.ngo.select("ngo_id", F.lit(True).alias("_known")).join(rollups.ngo_raised(t), "ngo_id", "left")
    out = keys.join(known, "ngo_id", "left").select(
        "ngo_id", F.when(F.col("_known"), F.coalesce("raised", _zero_money())).alias("total_raised"))
    return shape(out, "ngo_id bigint, total_raised decimal(25,2)")


def ngo_volunteer_count(t: Tables, ids: IdSet = None) -> DataFrame:
    """Exact distinct volunteers over sign-ups to events of each requested NGO's projects; 0 if none."""
    keys = requested(t, ids, "ngo", "ngo_id")
    counts = rollups.ngo_volunteers(t).groupBy("ngo_id").agg(F.count(F.lit(1)).alias("volunteer_count"))
    out = keys.join(counts, "ngo_id", "left").select(
        "ngo_id", F.coalesce("volunteer_count", F.lit(0)).alias("volunteer_count"))
    return shape(out, "ngo_id bigint, volunteer_count bigint")


def ngo_summary(t: Tables, ids: IdSet = None) -> DataFrame:
    """Per requested NGO: found, name, money raised and unique volunteers."""
    keys = requested(t, ids, "ngo", "ngo_id")
    reach = rollups.ngo_volunteers(t).groupBy("ngo_id").agg(F.count(F.lit(1)).alias("_v"))
    known = (t.ngo.select("ngo_id", "name", F.lit(True).alias("found"))
             .join(rollups.ngo_raised(t), "ngo_id", "left").join(reach, "ngo_id", "left")
             .select("ngo_id", "name", "found", F.coalesce("raised", _zero_money()).alias("total_raised"),
                     F.coalesce("_v", F.lit(0)).alias("unique_volunteers")))
    out = keys.join(known, "ngo_id", "left").withColumn("found", F.coalesce("found", F.lit(False)))
    return shape(out, "ngo_id bigint, found boolean, name string, total_raised decimal(25,2), "
                      "unique_volunteers bigint")


def approx_ngo_volunteer_reach(t: Tables, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct volunteers per NGO from HLL sketches with
    2^lg_config_k buckets (relative standard error about 0.4% at the default,
    exact up to coupon collisions for small counts); exactly 0 for an NGO with
    no sign-up. Sketches merge, so partial sketches from partitions combine
    without ever bringing the volunteer ids together."""
    # One sketch per event first: the mass event's rows shrink to one sketch
    # before any join, and the join to the NGO moves sketches, not sign-ups.
    per_event = t.event_volunteers.groupBy("event_id").agg(F.hll_sketch_agg("volunteer_id", lg_config_k).alias("_s"))
    per_ngo = per_event.join(rollups.event_ngo(t), "event_id").groupBy("ngo_id").agg(
        F.hll_union_agg("_s").alias("_s"))
    est = per_ngo.select("ngo_id", F.hll_sketch_estimate("_s").alias("_e"))
    out = t.ngo.select("ngo_id").join(est, "ngo_id", "left").select(
        "ngo_id", F.coalesce(F.col("_e"), F.lit(0)).cast("double").alias("volunteer_estimate"))
    return shape(out, "ngo_id bigint, volunteer_estimate double")


def ngo_annual_statement(t: Tables) -> DataFrame:
    """Every NGO by calendar year: money raised and spent, the balance carried forward, events
    held, and the volunteers signed up for them with their hours.

    A year appears if a project of the NGO has a dated gift, expense or event in it. Each kind
    of fact is summed by NGO and year for itself. Repeated sign-ups of a volunteer add their
    hours each time but count one volunteer, known or not.
    """
    projects = t.projects.select("project_id", "ngo_id").join(t.ngo.select("ngo_id"), "ngo_id", "left_semi")
    none = F.lit(0).cast("decimal(25,2)")

    def money(rows: DataFrame, date: str, name: str) -> DataFrame:
        sums = (rows.where(F.col(date).isNotNull()).groupBy("project_id", F.year(date).alias("year"))
                .agg(F.coalesce(F.sum("amount"), none).alias(name)))
        return sums.join(projects, "project_id").groupBy("ngo_id", "year").agg(F.sum(name).alias(name))

    events = (t.ngo_events.where(F.col("event_date").isNotNull()).select("event_id", "project_id", F.year("event_date").alias("year"))
              .join(projects, "project_id").select("event_id", "ngo_id", "year"))
    held = events.groupBy("ngo_id", "year").agg(F.count(F.lit(1)).alias("events_held"))
    # A volunteer's sign-ups become one row per NGO and year before they are counted.
    signups = rollups.signups_at(t, events, "volunteer_id", "hours_volunteered").drop("event_id")
    people = (deal(signups, "volunteer_id", t.event_volunteers.count())
              .groupBy("ngo_id", "year", "volunteer_id").agg(F.sum("hours_volunteered").alias("hours"))
              .groupBy("ngo_id", "year").agg(F.count("volunteer_id").alias("volunteers"), F.sum("hours").alias("hours")))
    keys = ["ngo_id", "year"]
    facts = (money(t.donation, "donation_date", "raised").join(money(t.expenses, "expense_date", "spent"), keys, "full")
             .join(held, keys, "full").join(people, keys, "left"))
    years = facts.select(*keys, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("raised", "spent", "events_held", "volunteers", "hours")])
    carried = Window.partitionBy("ngo_id").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = years.withColumn("balance", F.sum(F.col("raised") - F.col("spent")).over(carried))
    return shape(out, "ngo_id bigint, year int, raised decimal(25,2), spent decimal(25,2), balance decimal(26,2), "
                      "events_held bigint, volunteers bigint, hours decimal(16,2)")
