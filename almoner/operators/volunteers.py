"""Volunteer reports: hours, levels, rankings, engagement, rosters and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.exprs import dec, engagement_score, full_name, pct, shape, volunteer_level
from almoner.operators.browse import browse
from almoner.operators import ordered, rollups
from almoner.operators.keys import IdSet, requested
from almoner.operators.spread import deal, task_count
from almoner.sources.tables import Tables

def _zero_hours():
    return F.lit(0).cast("decimal(16,2)")


def volunteer_hours(t: Tables, ids: IdSet = None) -> DataFrame:
    """Hours per requested volunteer over every sign-up in any status; 0 if none."""
    keys = requested(t, ids, "volunteer", "volunteer_id")
    out = keys.join(rollups.volunteer_hours_by_id(t), "volunteer_id", "left").select(
        "volunteer_id", F.coalesce("hours", _zero_hours()).alias("total_hours"))
    return shape(out, "volunteer_id bigint, total_hours decimal(16,2)")


def _levels(t: Tables) -> DataFrame:
    """Every known volunteer with summed hours (0 if none) and level."""
    return (t.volunteer.select("volunteer_id")
            .join(rollups.volunteer_hours_by_id(t), "volunteer_id", "left")
            .select("volunteer_id", F.coalesce("hours", _zero_hours()).alias("hours"))
            .withColumn("status", volunteer_level("hours")))


def volunteer_status(t: Tables, ids: IdSet = None) -> DataFrame:
    """EXPERT / EXPERIENCED / ACTIVE / BEGINNER per requested volunteer; NOT FOUND for unknown ids."""
    keys = requested(t, ids, "volunteer", "volunteer_id")
    out = keys.join(_levels(t), "volunteer_id", "left").select(
        "volunteer_id", F.coalesce("status", F.lit("NOT FOUND")).alias("status"))
    return shape(out, "volunteer_id bigint, status string")


def volunteer_history(t: Tables, ids: IdSet = None) -> DataFrame:
    """Each requested volunteer's sign-ups to existing events, with event name
    and date (a yyyy-MM-dd string), and their level; one row of NULL event
    columns when there are none."""
    people = t.volunteer.select("volunteer_id", full_name().alias("full_name"))
    if ids is not None:
        people = people.join(requested(t, ids, "volunteer", "volunteer_id"), "volunteer_id", "left_semi")
    signups = (t.event_volunteers.select("ev_id", "event_id", "volunteer_id", "participation_status",
                                         "hours_volunteered")
               .join(t.ngo_events.select("event_id", F.col("name").alias("event_name"), "event_date"),
                     "event_id"))
    out = (people.join(signups, "volunteer_id", "left")
           .join(_levels(t).select("volunteer_id", "status"), "volunteer_id", "left")
           .withColumn("event_date", F.date_format("event_date", "yyyy-MM-dd")))
    # A row per sign-up: left unsorted, as a global sort of the largest table
    # would cost a full shuffle that a listing does not need.
    return shape(out, "volunteer_id bigint, ev_id bigint, full_name string, event_name string, "
                      "event_date string, participation_status string, hours_volunteered decimal(6,2), "
                      "status string")


def event_roster(t: Tables, ids: IdSet = None) -> DataFrame:
    """Volunteers signed up for each requested event id (every id a sign-up
    names by default), one row per sign-up of a known volunteer."""
    s = t.event_volunteers
    if ids is not None:
        s = s.join(requested(t, ids, "event_volunteers", "event_id"), "event_id", "left_semi")
    out = s.join(t.volunteer.select("volunteer_id", full_name().alias("full_name"), "skills"), "volunteer_id")
    # A row per sign-up, unsorted; read one event with
    # ``.where(event_id == x).orderBy(hours desc nulls first)``.
    return shape(out, "event_id bigint, ev_id bigint, volunteer_id bigint, full_name string, skills string, "
                      "participation_status string, hours_volunteered decimal(6,2)")


def volunteer_skill_ranking(t: Tables) -> DataFrame:
    """Every volunteer's hours, ranked within the exact skills label (NULL is
    one label), with the share of that label's hours."""
    v = _levels(t).select("volunteer_id", F.col("hours").alias("total_hours")).join(
        t.volunteer.select("volunteer_id", full_name().alias("full_name"), "skills"), "volunteer_id")
    # Rank by counting larger values per label: a label holding most
    # volunteers is spread over many tasks instead of one window partition.
    ranked = ordered.rank_desc(v, "total_hours", "rank_in_skill", partition_by=["skills"])
    label = v.groupBy("skills").agg(F.sum("total_hours").alias("_label_hours"))
    label = label.select(F.col("skills").alias("_s"), "_label_hours")
    out = (ranked.join(label, F.col("skills").eqNullSafe(F.col("_s")))
           .withColumn("pct_of_skill_total", pct("total_hours", "_label_hours")))
    return shape(out, "volunteer_id bigint, full_name string, skills string, total_hours decimal(16,2), "
                      "rank_in_skill int, pct_of_skill_total decimal(20,2)").orderBy(
        F.col("skills").asc_nulls_last(), "rank_in_skill", "volunteer_id")


def volunteer_engagement(t: Tables, n: int = 20) -> DataFrame:
    """The n volunteers with the highest score 0.3 x events + 0.5 x hours +
    0.2 x PRESENT rows, among volunteers with a sign-up."""
    a = rollups.volunteer_activity(t).join(t.volunteer.select("volunteer_id").hint("shuffle_hash"), "volunteer_id", "left_semi")
    a = a.withColumn("engagement_score",
                     engagement_score("events_participated", "total_hours", "times_present"))
    order = F.col("engagement_score").desc(), "volunteer_id"
    # Names are looked up for the n volunteers found, not moved for all.
    people = t.volunteer.select("volunteer_id", full_name().alias("volunteer_name"), "skills", "availability")
    top = a.orderBy(*order).limit(n).join(people, "volunteer_id").orderBy(*order).limit(n)
    return shape(top, "volunteer_id bigint, volunteer_name string, skills string, availability string, "
                      "events_participated bigint, total_hours decimal(16,2), times_present bigint, "
                      "engagement_score decimal(20,2)").orderBy(F.col("engagement_score").desc(), "volunteer_id")


def volunteer_profile(t: Tables) -> DataFrame:
    """One row per volunteer: events, hours, PRESENT rows, level and engagement score."""
    # One row for each volunteer is looked up in memory, so neither side is sorted.
    a = t.volunteer.select("volunteer_id").join(rollups.volunteer_activity(t).hint("shuffle_hash"), "volunteer_id", "left")
    a = a.select("volunteer_id",
                 F.coalesce("events_participated", F.lit(0)).alias("events_participated"),
                 F.coalesce("total_hours", _zero_hours()).alias("total_hours"),
                 F.coalesce("times_present", F.lit(0)).alias("times_present"))
    out = a.withColumn("level", volunteer_level("total_hours")).withColumn(
        "engagement_score", engagement_score("events_participated", "total_hours", "times_present"))
    return shape(out, "volunteer_id bigint, events_participated bigint, total_hours decimal(16,2), "
                      "times_present bigint, level string, engagement_score decimal(20,2)")


def volunteer_cohorts(t: Tables) -> DataFrame:
    """Registrations per year (NULL dates last), running count and share of all volunteers."""
    years = (t.volunteer.groupBy(F.date_format("registration_date", "yyyy").alias("cohort_year"))
             .agg(F.count(F.lit(1)).alias("volunteers_registered")))
    everyone = t.volunteer.agg(F.count(F.lit(1))).scalar()
    # One row per calendar year: a bounded window.
    w = (Window.orderBy(F.col("cohort_year").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = years.select("cohort_year", "volunteers_registered",
                       F.sum("volunteers_registered").over(w).alias("cumulative_volunteers"),
                       pct("volunteers_registered", everyone).alias("pct_of_total"))
    return shape(out, "cohort_year string, volunteers_registered bigint, cumulative_volunteers bigint, "
                      "pct_of_total decimal(20,2)").orderBy(F.col("cohort_year").asc_nulls_last())


def _project_skill_volunteers(t: Tables) -> DataFrame:
    """(project_id, volunteer_id, hours) for sign-ups to existing events of
    existing projects by known volunteers, with the volunteer's skills."""
    events = t.ngo_events.select("event_id", "project_id").join(
        t.projects.select("project_id"), "project_id", "left_semi")
    signups = rollups.signups_at(t, events, "volunteer_id", "hours_volunteered").drop("event_id")
    per_project = (deal(signups, "volunteer_id", t.event_volunteers.count())
                   .groupBy("project_id", "volunteer_id").agg(F.sum("hours_volunteered").alias("hours")))
    return per_project.join(t.volunteer.select("volunteer_id", "skills"), "volunteer_id")


def project_skill_quartiles(t: Tables) -> DataFrame:
    """Per project and skills label: distinct volunteers, hours and the label's
    quartile within the project by hours (NULL hours first)."""
    labels = (_project_skill_volunteers(t).groupBy("project_id", "skills")
              .agg(F.count(F.lit(1)).alias("volunteers_with_skill"),
                   F.sum("hours").alias("total_skill_hours")))
    # A project has at most one row per skills label: a bounded window partition.
    w = Window.partitionBy("project_id").orderBy(F.col("total_skill_hours").desc_nulls_first(),
                                                 F.col("skills").asc_nulls_last())
    out = (labels.withColumn("skill_quartile", F.ntile(4).over(w))
           .join(t.projects.select("project_id", F.col("name").alias("project_name")), "project_id"))
    return shape(out, "project_id bigint, project_name string, skills string, volunteers_with_skill bigint, "
                      "total_skill_hours decimal(16,2), skill_quartile int").orderBy(
        "project_name", "project_id", F.col("total_skill_hours").desc_nulls_first(), F.col("skills").asc_nulls_last())


def approx_project_skill_volunteers(t: Tables, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct volunteers per (project, skills label) from HLL
    sketches with 2^lg_config_k buckets; the pairs themselves are exact.

    Small groups stay in the sketch's coupon-list mode, which is exact up to
    hash collisions of 26-bit coupons; large groups have a relative standard
    error of about 1.04 / sqrt(2^lg_config_k) (0.4% at the default)."""
    # Sketch per (event, skills label) first: sign-ups meet volunteers on the
    # volunteer id (no hot key), and only sketches travel to the projects.
    labelled = t.event_volunteers.select("event_id", "volunteer_id").join(
        t.volunteer.select("volunteer_id", "skills"), "volunteer_id")
    per_event = labelled.groupBy("event_id", "skills").agg(F.hll_sketch_agg("volunteer_id", lg_config_k).alias("_s"))
    events = t.ngo_events.select("event_id", "project_id").join(
        t.projects.select("project_id"), "project_id", "left_semi")
    per_project = per_event.join(events, "event_id").groupBy("project_id", "skills").agg(
        F.hll_union_agg("_s").alias("_s"))
    out = per_project.select("project_id", "skills",
                             F.hll_sketch_estimate("_s").cast("double").alias("volunteer_estimate"))
    return shape(out, "project_id bigint, skills string, volunteer_estimate double")


def search_volunteers(t: Tables, skills: str | None = None, availability: str | None = None,
                      search: str | None = None) -> DataFrame:
    """Browse volunteers: skills equal ignoring case and outer spaces,
    availability equal exactly, and a case-insensitive name search over first
    and last name. A filter left as None is not applied."""
    v = t.volunteer
    if skills is not None:
        v = v.where(F.lower(F.trim(F.col("skills"))) == skills.strip().lower())
    if availability is not None:
        v = v.where(F.col("availability") == availability)
    if search is not None:
        needle = F.lit(search.lower())
        v = v.where(F.contains(F.lower("first_name"), needle) | F.contains(F.lower("last_name"), needle))
    return shape(v, "volunteer_id bigint, first_name string, last_name string, skills string, "
                    "availability string, registration_date timestamp_ntz").orderBy("last_name", "first_name",
                                                                                    "volunteer_id")


def event_coverage(t: Tables) -> DataFrame:
    """Per event (empty events too): sign-ups, hours, PRESENT and ABSENT rows
    and the attendance rate."""
    per_event = t.event_volunteers.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("volunteers_assigned"),
        F.sum("hours_volunteered").alias("total_hours"),
        F.count_if(F.col("participation_status") == "PRESENT").alias("attended"),
        F.count_if(F.col("participation_status") == "ABSENT").alias("absent"))
    e = t.ngo_events.select("event_id", F.col("name").alias("event_name"), "event_date", "location")
    out = e.join(per_event, "event_id", "left").select(
        "event_id", "event_name", "event_date", "location",
        F.coalesce("volunteers_assigned", F.lit(0)).alias("volunteers_assigned"),
        F.coalesce("total_hours", _zero_hours()).alias("total_hours"),
        F.coalesce("attended", F.lit(0)).alias("attended"),
        F.coalesce("absent", F.lit(0)).alias("absent"),
        pct("attended", "volunteers_assigned").alias("attendance_rate_pct"))
    return shape(out, "event_id bigint, event_name string, event_date timestamp_ntz, location string, "
                      "volunteers_assigned bigint, total_hours decimal(16,2), attended bigint, absent bigint, "
                      "attendance_rate_pct decimal(20,2)").orderBy(
        F.col("attendance_rate_pct").asc_nulls_last(), "event_id")


def task_completion(t: Tables) -> DataFrame:
    """Per event with tasks: task counts by exact status and the share completed."""
    s = F.col("status")
    per_event = t.event_tasks.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.count_if(s == "COMPLETED").alias("completed"),
        F.count_if(s == "IN PROGRESS").alias("in_progress"),
        F.count_if(s == "PENDING").alias("pending"))
    out = (per_event.join(t.ngo_events.select("event_id", F.col("name").alias("event_name"), "event_date"),
                          "event_id")
           .withColumn("completion_rate_pct", pct("completed", "total_tasks")))
    return shape(out, "event_id bigint, event_name string, event_date timestamp_ntz, total_tasks bigint, "
                      "completed bigint, in_progress bigint, pending bigint, completion_rate_pct decimal(20,2)"
                 ).orderBy(F.col("completion_rate_pct").desc(), "event_id")


def duplicate_signups(t: Tables) -> DataFrame:
    """(event, volunteer) pairs stored more than once, with the sign-up to keep
    (the smallest ev_id) and the pair's total hours."""
    signups = t.event_volunteers.select("event_id", "volunteer_id", "ev_id", "hours_volunteered")
    out = (deal(signups, "volunteer_id", t.event_volunteers.count()).groupBy("event_id", "volunteer_id")
           .agg(F.count(F.lit(1)).alias("copies"), F.min("ev_id").alias("keep_ev_id"),
                F.coalesce(F.sum("hours_volunteered"), _zero_hours()).alias("hours_total"))
           .where(F.col("copies") > 1))
    return shape(out, "event_id bigint, volunteer_id bigint, copies bigint, keep_ev_id bigint, "
                      "hours_total decimal(16,2)")


def volunteer_no_shows(t: Tables, min_signups: int = 3, threshold_pct: str = "50") -> DataFrame:
    """Known volunteers with at least ``min_signups`` sign-ups whose exact
    ABSENT rows exceed ``threshold_pct`` percent of their sign-ups, for
    follow-up on reliability."""
    s = t.event_volunteers.groupBy("volunteer_id").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if(F.col("participation_status") == "ABSENT").alias("absences"))
    s = s.where((F.col("signups") >= min_signups)
                & (F.col("absences") * 100 > F.col("signups") * dec(threshold_pct)))
    out = (s.withColumn("absence_rate_pct", pct("absences", "signups"))
           .join(t.volunteer.select("volunteer_id", full_name().alias("full_name"), "phone", "email"),
                 "volunteer_id"))
    return shape(out, "volunteer_id bigint, full_name string, phone string, email string, signups bigint, "
                      "absences bigint, absence_rate_pct decimal(20,2)").orderBy(
        F.col("absence_rate_pct").desc(), "volunteer_id")


def search_participation(t: Tables, status: str, start: str, end: str, search: str) -> DataFrame:
    """Sign-ups of an exact status to events dated from ``start`` up to but not on ``end``
    whose name contains ``search`` in any case; unknown volunteers have a NULL name."""
    events = browse(t, "ngo_events", contains={"name": search}, between={"event_date": (start, end)})
    found = (browse(t, "event_volunteers", equals={"participation_status": status})
             .join(events.select("event_id", F.col("name").alias("event_name"), "event_date"), "event_id")
             .join(t.volunteer.select("volunteer_id", full_name().alias("volunteer_name")), "volunteer_id", "left"))
    return shape(found, "ev_id bigint, event_id bigint, event_name string, event_date timestamp_ntz, volunteer_id bigint, "
                        "volunteer_name string, participation_status string, hours_volunteered decimal(6,2)")


def requested_history(t: Tables, ids: IdSet) -> DataFrame:
    """The history of :func:`volunteer_history` for every id asked for: an id that no volunteer
    has gives one row with status NOT FOUND.

    The ids cut the sign-ups before these are joined or summed.
    """
    people = (requested(t, ids, "volunteer", "volunteer_id").where(F.col("volunteer_id").isNotNull())
              .join(t.volunteer.select("volunteer_id", full_name().alias("full_name"), F.lit(True).alias("_known")), "volunteer_id", "left"))
    signups = t.event_volunteers.join(people.where("_known").select("volunteer_id"), "volunteer_id", "left_semi")
    hours = signups.groupBy("volunteer_id").agg(F.sum("hours_volunteered").alias("_hours"))
    listed = (signups.select("ev_id", "event_id", "volunteer_id", "participation_status", "hours_volunteered")
              .join(t.ngo_events.select("event_id", F.col("name").alias("event_name"), F.date_format("event_date", "yyyy-MM-dd").alias("event_date")), "event_id"))
    level = F.when(F.col("_known"), volunteer_level(F.coalesce("_hours", _zero_hours()))).otherwise("NOT FOUND")
    out = people.join(hours, "volunteer_id", "left").join(listed, "volunteer_id", "left").withColumn("status", level)
    return shape(out, "volunteer_id bigint, ev_id bigint, full_name string, event_name string, event_date string, "
                      "participation_status string, hours_volunteered decimal(6,2), status string")


def event_staffing_gap(t: Tables) -> DataFrame:
    """Events at which fewer volunteers were present than planned. A volunteer counts once, and
    only under the exact status PRESENT; events where nobody was present count 0."""
    present = (t.event_volunteers.where(F.col("participation_status") == "PRESENT").select("event_id", "volunteer_id").distinct()
               .groupBy("event_id").agg(F.count("volunteer_id").alias("present_volunteers")))
    planned = t.event_plans.where(F.col("planned_volunteers") > 0)
    out = (t.ngo_events.select("event_id", F.col("name").alias("event_name"), "event_date").join(planned, "event_id")
           .join(present, "event_id", "left").withColumn("present_volunteers", F.coalesce("present_volunteers", F.lit(0)))
           .withColumn("shortfall", F.col("planned_volunteers") - F.col("present_volunteers")).where(F.col("shortfall") > 0))
    return shape(out, "event_id bigint, event_name string, event_date timestamp_ntz, planned_volunteers bigint, "
                      "present_volunteers bigint, shortfall bigint")


# Places listed in one row before they become rows of their own.
_PLACES = 10_000


def event_invitations(t: Tables, as_of: str) -> DataFrame:
    """Whom to invite to events from ``as_of`` on that lack volunteers: those most often PRESENT at
    earlier events of the same project, until the open places are filled.

    A project's candidates are ranked once for all of its events. An event with ``p`` planned
    and ``s`` signed-up volunteers invites ``p - s`` of them and passes over ``s`` at most, so
    the first ``p`` candidates are enough: they are looked up by rank, and the work grows with
    the planned places rather than with events times candidates.
    """
    day = F.lit(as_of).cast("timestamp_ntz")
    events = t.ngo_events.select("event_id", "project_id", "event_date")
    signups = t.event_volunteers.count()
    present = (rollups.signups_at(t, events.where(F.col("event_date") < day).select("event_id", "project_id"), "volunteer_id", "participation_status")
               .where(F.col("participation_status") == "PRESENT").select("project_id", "volunteer_id", "event_id"))
    came = (deal(present, "volunteer_id", signups).distinct()
            .groupBy("project_id", "volunteer_id").agg(F.count(F.lit(1)).alias("earlier_events"))
            .join(t.volunteer.select("volunteer_id", "email"), "volunteer_id").withColumn("_one", F.lit(1).cast("bigint")))
    ranked = ordered.running(came, "_one", [F.col("earlier_events").desc(), F.col("volunteer_id")], "_place", partition_by=["project_id"],
                             buckets=task_count(signups)).drop("_one")

    coming = events.where(F.col("event_date") >= day).join(t.event_plans.where(F.col("planned_volunteers") > 0), "event_id")
    signed = deal(rollups.signups_at(t, coming.select("event_id"), "volunteer_id"), "volunteer_id", signups).distinct()
    taken = signed.groupBy("event_id").agg(F.count("volunteer_id").alias("_taken"))
    known = ranked.groupBy("project_id").agg(F.count(F.lit(1)).alias("_known"))
    short = (coming.join(taken, "event_id", "left").join(known, "project_id")
             .withColumn("_open", F.col("planned_volunteers") - F.coalesce("_taken", F.lit(0))).where(F.col("_open") > 0)
             .withColumn("_last", F.least("planned_volunteers", "_known")))
    places = (short.select("event_id", "project_id", "_open", "_last", F.explode(F.sequence(F.lit(1).cast("bigint"), "_last", F.lit(_PLACES).cast("bigint"))).alias("_from"))
              .select("event_id", "project_id", "_open", F.explode(F.sequence("_from", F.least("_last", F.col("_from") + _PLACES - 1))).alias("_place")))
    free = places.join(ranked, ["project_id", "_place"]).join(signed, ["event_id", "volunteer_id"], "left_anti")
    position = F.row_number().over(Window.partitionBy("event_id").orderBy("_place"))
    out = free.withColumn("position", position).where(F.col("position") <= F.col("_open"))
    return shape(out, "event_id bigint, position int, volunteer_id bigint, email string, earlier_events bigint")
