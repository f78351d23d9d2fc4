"""The part of every table that concerns an NGO, for exports that stand on their own."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.sources.tables import Tables

# Names the NGO whose package a row is in, beside the row's own columns.
PACKAGE = "package_ngo_id"


def ngo_packages(t: Tables, keep: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Each of the ten tables with the package that a row belongs to; a row may be in several.

    An NGO's package has its projects, their donations, expenses and events, the tasks and
    sign-ups of these events, the donors and volunteers that these name, and the staff that
    the NGO employs or that its projects or expenses name. So a reference that resolves in
    the tables also does so within the package; only the employer of staff from
    elsewhere may be missing. Rows that concern no known NGO are in no package.

    ``keep`` gets each table's name and rows, and returns them as stored: tables that depend on
    others read these from there rather than join them again.
    """
    found: dict[str, DataFrame] = {}

    def add(name: str, key: str, owners: DataFrame) -> None:
        found[name] = keep(name, t[name].join(owners, key).select(*t[name].columns, PACKAGE))

    def members(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(PACKAGE, key).distinct()

    ngos = t.ngo.select("ngo_id", F.col("ngo_id").alias(PACKAGE)).distinct()
    add("ngo", "ngo_id", ngos)
    add("projects", "ngo_id", ngos)
    owners = members(found["projects"], "project_id")
    for name in ("donation", "expenses", "ngo_events"):
        add(name, "project_id", owners)
    events = members(found["ngo_events"], "event_id")
    for name in ("event_tasks", "event_volunteers"):
        add(name, "event_id", events)
    add("donor", "donor_id", members(found["donation"], "donor_id"))
    add("volunteer", "volunteer_id", members(found["event_volunteers"], "volunteer_id"))
    named = [members(rows, "staff_id") for rows in (t.staff.join(ngos, "ngo_id"), found["projects"], found["expenses"])]
    add("staff", "staff_id", reduce(DataFrame.unionByName, named).distinct())
    return found
