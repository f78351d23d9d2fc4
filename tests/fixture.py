"""A small hand-built set of tables covering NULLs, ties, thresholds and unknown ids.

Names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from almoner.schema import SPECS, struct
from almoner.sources.tables import Tables


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def rows_for(table: str, values: list[dict]) -> list[tuple]:
    cols = SPECS[table].column_names
    return [tuple(v.get(c) for c in cols) for v in values]


def frame(spark: SparkSession, table: str, values: list[dict]):
    return spark.createDataFrame(rows_for(table, values), SPECS[table].struct())


def hand_tables(spark: SparkSession) -> Tables:
    ngo = [dict(ngo_id=1, name="Alpha", founded_date=ts("2010-12-31")), dict(ngo_id=2, name="Beta")]
    staff = [dict(staff_id=1, ngo_id=1, first_name="Ann", last_name="Lee", salary=D("100")),
             dict(staff_id=2, ngo_id=1, first_name="Bo", last_name="Kim", salary=D("300")),
             dict(staff_id=3, ngo_id=1, first_name="Cy", last_name="Roy", salary=None)]
    projects = [dict(project_id=1, ngo_id=1, staff_id=1, name="Wells", budget=D("1000")),
                dict(project_id=2, ngo_id=1, staff_id=1, name="Books", budget=D("0")),
                dict(project_id=3, ngo_id=1, staff_id=2, name="Meals", budget=None)]
    donor = [dict(donor_id=1, name="D1", donor_type="Person"), dict(donor_id=2, name="D2", donor_type="Firm"),
             dict(donor_id=3, name="D3", donor_type="Person"), dict(donor_id=4, name="D4", donor_type="Person")]
    donation = [
        dict(donation_id=1, donor_id=1, project_id=1, donation_date=ts("2024-01-15"), amount=D("100"), payment_method="CARD"),
        dict(donation_id=2, donor_id=1, project_id=1, donation_date=ts("2024-01-20"), amount=D("100"), payment_method="CASH"),
        dict(donation_id=3, donor_id=2, project_id=1, donation_date=ts("2024-03-01"), amount=D("200"), payment_method="CARD"),
        dict(donation_id=4, donor_id=4, project_id=3, donation_date=ts("2025-01-01"), amount=D("50"), payment_method="CARD"),
    ]
    expenses = [dict(expense_id=1, project_id=1, staff_id=1, amount=D("250"), expense_date=ts("2024-01-31"), category="Supplies"),
                dict(expense_id=2, project_id=2, staff_id=1, amount=D("50"), expense_date=ts("2024-03-05"))]
    volunteer = [dict(volunteer_id=1, first_name="Vi", last_name="One", skills="Medical", registration_date=ts("2023-05-01")),
                 dict(volunteer_id=2, first_name="Vu", last_name="Two", skills="Medical", registration_date=ts("2024-02-01")),
                 dict(volunteer_id=3, first_name="Va", last_name="Three", skills="Legal")]
    events = [dict(event_id=1, project_id=1, name="Dig", event_date=ts("2024-02-01")),
              dict(event_id=2, project_id=1, name="Open", event_date=ts("2024-04-01")),
              dict(event_id=3, project_id=2, name="Fair", event_date=ts("2024-05-01"))]
    signups = [dict(ev_id=1, event_id=1, volunteer_id=1, participation_status="PRESENT", hours_volunteered=D("6")),
               dict(ev_id=2, event_id=1, volunteer_id=2, participation_status="ABSENT", hours_volunteered=None),
               dict(ev_id=3, event_id=2, volunteer_id=1, participation_status="ASSIGNED", hours_volunteered=D("4"))]
    tasks = [dict(task_id=1, event_id=1, task_name="a", status="COMPLETED"),
             dict(task_id=2, event_id=1, task_name="b", status="PENDING"),
             dict(task_id=3, event_id=1, task_name="c", status=None),
             dict(task_id=4, event_id=2, task_name="d", status="IN PROGRESS")]
    return Tables.of(
        spark,
        ngo=frame(spark, "ngo", ngo), staff=frame(spark, "staff", staff), projects=frame(spark, "projects", projects),
        donor=frame(spark, "donor", donor), donation=frame(spark, "donation", donation),
        expenses=frame(spark, "expenses", expenses), volunteer=frame(spark, "volunteer", volunteer),
        ngo_events=frame(spark, "ngo_events", events), event_volunteers=frame(spark, "event_volunteers", signups),
        event_tasks=frame(spark, "event_tasks", tasks),
    )


__all__ = ["hand_tables", "frame", "ts", "D", "struct"]
