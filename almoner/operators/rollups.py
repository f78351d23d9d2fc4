"""Aggregates shared by several reports, each computed once per fact table.

Facts are always aggregated to their grain (project, donor, volunteer, event)
before they are joined to anything, so no report multiplies one fact by
another and hot keys (a donor who gives very often, the mass event) are
collapsed by the map-side partial aggregate before the shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.operators.spread import deal
from almoner.sources.tables import Tables

SHARED: dict[str, Callable[[Tables], DataFrame]] = {}
"""The aggregates a bundle may carry precomputed (see ``Tables.with_shared``), by name."""


def _shared(build: Callable[[Tables], DataFrame]) -> Callable[[Tables], DataFrame]:
    @functools.wraps(build)
    def aggregate(t: Tables) -> DataFrame:
        kept = t.shared(build.__name__)
        return build(t) if kept is None else kept
    SHARED[build.__name__] = aggregate
    return aggregate


@_shared
def donations_by_project(t: Tables) -> DataFrame:
    """project_id, donation_rows, amount_rows (non-NULL amounts), donated (NULL if none)."""
    return t.donation.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("donation_rows"),
        F.count("amount").alias("amount_rows"),
        F.sum("amount").alias("donated"),
    )


def _distinct_amount_sum(facts: DataFrame, out: str) -> DataFrame:
    # Two-level aggregate: (project, amount) first, so one project's rows
    # never have to meet in one task before they are reduced.
    return (facts.where(F.col("amount").isNotNull())
            .select("project_id", "amount").distinct()
            .groupBy("project_id").agg(F.sum("amount").alias(out)))


@_shared
def distinct_donations_by_project(t: Tables) -> DataFrame:
    """project_id, donated: the sum of the project's distinct donation amounts."""
    return _distinct_amount_sum(t.donation, "donated")


@_shared
def distinct_expenses_by_project(t: Tables) -> DataFrame:
    """project_id, spent: the sum of the project's distinct expense amounts."""
    return _distinct_amount_sum(t.expenses, "spent")


@_shared
def expenses_by_project(t: Tables) -> DataFrame:
    """project_id, expense_rows, spent (NULL if no non-NULL amount)."""
    return t.expenses.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("expense_rows"),
        F.sum("amount").alias("spent"),
    )


def project_money(t: Tables, distinct_amounts: bool = False) -> DataFrame:
    """Every project with donated and spent money (0 when none).

    With ``distinct_amounts`` each project's equal amounts count once, which is
    how the original finance and risk reports add them up.
    """
    if distinct_amounts:
        donated = distinct_donations_by_project(t)
        spent = distinct_expenses_by_project(t)
    else:
        donated = donations_by_project(t).select("project_id", "donated")
        spent = expenses_by_project(t).select("project_id", "spent")
    return (t.projects.select("project_id", "name", "budget", "ngo_id", "staff_id")
            .join(donated, "project_id", "left")
            .join(spent, "project_id", "left")
            .withColumn("donated", F.coalesce("donated", F.lit(0).cast("decimal(25,2)")))
            .withColumn("spent", F.coalesce("spent", F.lit(0).cast("decimal(25,2)"))))


@_shared
def donor_totals(t: Tables) -> DataFrame:
    """Known donors with at least one donation row: gifts and total (NULL if all amounts are NULL)."""
    per_donor = t.donation.groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.sum("amount").alias("total"),
    )
    return per_donor.join(t.donor.select("donor_id", "name", "donor_type"), "donor_id")


@_shared
def volunteer_activity(t: Tables) -> DataFrame:
    """Per volunteer id named by a sign-up (any status, any event id): rows,
    distinct events, hours (NULL as 0) and exact PRESENT rows."""
    signups = t.event_volunteers.select("volunteer_id", "event_id", "hours_volunteered",
                                        (F.col("participation_status") == "PRESENT").alias("was_present"))
    per_event = deal(signups, "volunteer_id", t.event_volunteers.count()).groupBy("volunteer_id", "event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("hours_volunteered").alias("hours"),
        F.count_if("was_present").alias("present"),
    )
    return per_event.groupBy("volunteer_id").agg(
        F.sum("rows").alias("signups"),
        F.count(F.lit(1)).alias("events_participated"),
        F.coalesce(F.sum("hours"), F.lit(0).cast("decimal(16,2)")).alias("total_hours"),
        F.sum("present").alias("times_present"),
    )


@_shared
def volunteer_hours_by_id(t: Tables) -> DataFrame:
    """volunteer_id, hours: non-NULL hours over all sign-ups, whatever the status or event."""
    return t.event_volunteers.groupBy("volunteer_id").agg(
        F.sum("hours_volunteered").alias("hours"))


def event_ngo(t: Tables) -> DataFrame:
    """event_id to ngo_id, for events whose project exists."""
    return (t.ngo_events.select("event_id", "project_id")
            .join(t.projects.select("project_id", "ngo_id"), "project_id")
            .select("event_id", "ngo_id"))


def signups_at(t: Tables, events: DataFrame, *columns: str) -> DataFrame:
    """These columns of the sign-ups to ``events`` (one row for each event_id), with the events' own.

    The events are the side that a task keeps in memory; sign-ups, of which a mass event has very
    many, pass by unsorted.
    """
    return t.event_volunteers.select("event_id", *columns).join(events.hint("shuffle_hash"), "event_id")


@_shared
def ngo_volunteers(t: Tables) -> DataFrame:
    """Distinct (ngo_id, volunteer_id) over sign-ups to events of the NGO's projects."""
    reached = signups_at(t, event_ngo(t), "volunteer_id").select("ngo_id", "volunteer_id")
    return deal(reached, "volunteer_id", t.event_volunteers.count()).distinct()


def ngo_raised(t: Tables) -> DataFrame:
    """ngo_id, raised: non-NULL donation amounts over the NGO's existing projects."""
    per_project = donations_by_project(t).select("project_id", "donated")
    return (per_project.join(t.projects.select("project_id", "ngo_id"), "project_id")
            .groupBy("ngo_id").agg(F.sum("donated").alias("raised")))
