"""Batch jobs that write: loads with quarantine, validated edits, audits and
the nightly report run.

Each job takes the folder of current tables and an output folder (default: a
fresh folder under the shared checkpoint folder), writes its tables there as
Parquet and returns its result read back from what it wrote. Outputs are a
pure function of the inputs and are written with overwrite, so a job stopped
half way and run again writes the same tables and applies nothing twice; a
job whose outputs are already committed returns them without recomputing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.exprs import shape
from almoner.operators import donors, edits, integrity, packages, rollups, rules
from almoner.plans import reports
from almoner.plans.workspace import new_run_dir, read_if_committed, write_table
from almoner.schema import SIGNUPS, SPECS, STORED_TABLES
from almoner.sources.csv_files import load_csv
from almoner.sources.intake import conform_donations, distinct_messages, read_donation_intake
from almoner.sources.tables import read_tables

# Load time used for insert defaults by the scheduled runs.
LOAD_TIME = "2026-01-01 00:00:00"
# Events dated before this day are over and their tasks may be closed.
CLOSE_BEFORE = "2025-01-01"


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def _committed(spark: SparkSession, out: str, *names: str) -> list[DataFrame] | None:
    frames = [read_if_committed(spark, f"{out}/{n}") for n in names]
    return None if any(f is None for f in frames) else frames


def load_donation_intake(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Conform the donation upload: accepted rows to ``accepted`` (typed, as the
    donation table), failing rows with their reason to ``quarantine``."""
    out = _out(spark, out_dir, "load_donation_intake")
    done = _committed(spark, out, "accepted", "quarantine")
    if done is None:
        intake = read_donation_intake(spark, f"{folder.rstrip('/')}/donation_intake.parquet")
        conformed = conform_donations(distinct_messages(intake))
        write_table(conformed.where(F.col("error_code").isNull()).drop("error_code", "error_column"),
                    f"{out}/accepted")
        write_table(conformed.where(F.col("error_code").isNotNull()), f"{out}/quarantine")
        done = _committed(spark, out, "accepted", "quarantine")
    accepted, quarantine = done
    accepted = accepted.withColumn("error_code", F.lit(None).cast("string")).withColumn(
        "error_column", F.lit(None).cast("string"))
    return accepted.unionByName(quarantine)


def insert_donations(spark: SparkSession, folder: str, out_dir: str | None = None,
                     as_of: str | dt.datetime = LOAD_TIME) -> DataFrame:
    """Validated append of the donation upload: writes the new ``donation``
    table and the rejected messages to ``quarantine``; returns one outcome per seq."""
    out = _out(spark, out_dir, "insert_donations")
    done = _committed(spark, out, "outcomes", "donation")
    if done is None:
        t = read_tables(spark, folder)
        intake = read_donation_intake(spark, f"{folder.rstrip('/')}/donation_intake.parquet")
        # Validate once: the outcomes keep every column of the message, and
        # the quarantine and the new table are read from what was written.
        checked = write_table(edits.validate_donation_inserts(t, intake, as_of), f"{out}/outcomes")
        write_table(checked.where(F.col("error_code").isNotNull()), f"{out}/quarantine")
        accepted = checked.where(F.col("error_code").isNull()).select(*edits.DONATION_COLUMNS)
        write_table(t.donation.select(*edits.DONATION_COLUMNS).unionByName(accepted), f"{out}/donation")
        done = _committed(spark, out, "outcomes", "donation")
    return done[0].select("seq", "donation_id", "status", "donation_date", "error_code")


def upsert_donations(spark: SparkSession, folder: str, out_dir: str | None = None,
                     as_of: str | dt.datetime = LOAD_TIME) -> DataFrame:
    """Merge the donation upload by donation_id: writes the merged ``donation``
    table and the rejected messages to ``quarantine``; returns the merged table."""
    out = _out(spark, out_dir, "upsert_donations")
    done = _committed(spark, out, "donation")
    if done is None:
        t = read_tables(spark, folder)
        intake = read_donation_intake(spark, f"{folder.rstrip('/')}/donation_intake.parquet")
        # Check once; the quarantine and the merge read what was written.
        checked = write_table(edits.check_donation_upserts(t, intake), f"{out}/messages")
        write_table(checked.where(F.col("error_code").isNotNull()).select("seq", "donation_id", "error_code"),
                    f"{out}/quarantine")
        write_table(edits.merge_donation_upserts(t, checked, as_of), f"{out}/donation")
        done = _committed(spark, out, "donation")
    return done[0]


def register_volunteers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Process sign-up requests: writes the new ``event_volunteers`` table
    (stored rows plus inserted sign-ups, status ASSIGNED); returns one outcome per seq."""
    out = _out(spark, out_dir, "register_volunteers")
    done = _committed(spark, out, "outcomes", "event_volunteers")
    if done is None:
        t = read_tables(spark, folder)
        outcomes = write_table(rules.register_volunteers(t, t.signup_requests), f"{out}/outcomes")
        inserted = outcomes.where(F.col("outcome") == "INSERTED").select(
            "ev_id", "event_id", "volunteer_id", F.lit("ASSIGNED").alias("participation_status"),
            "hours_volunteered")
        write_table(t.event_volunteers.select(*SIGNUPS.column_names).unionByName(inserted),
                    f"{out}/event_volunteers")
        done = _committed(spark, out, "outcomes", "event_volunteers")
    return done[0]


def close_event_tasks(spark: SparkSession, folder: str, out_dir: str | None = None,
                      before: str | dt.datetime = CLOSE_BEFORE) -> DataFrame:
    """Close the tasks of past events: writes the new ``event_tasks`` table;
    returns the number of tasks closed per past event."""
    out = _out(spark, out_dir, "close_event_tasks")
    done = _committed(spark, out, "closed", "event_tasks")
    if done is None:
        tasks, closed = rules.close_event_tasks(read_tables(spark, folder), before)
        write_table(tasks, f"{out}/event_tasks")
        write_table(closed, f"{out}/closed")
        done = _committed(spark, out, "closed", "event_tasks")
    return done[0]


def delete_volunteers(spark: SparkSession, folder: str, out_dir: str | None = None, ids=None) -> DataFrame:
    """Delete volunteers (every stored one by default), refusing those with
    sign-ups: writes the new ``volunteer`` table; returns one outcome per id."""
    out = _out(spark, out_dir, "delete_volunteers")
    done = _committed(spark, out, "outcomes", "volunteer")
    if done is None:
        outcomes, remaining = edits.delete_volunteers(read_tables(spark, folder), ids)
        write_table(outcomes, f"{out}/outcomes")
        write_table(remaining, f"{out}/volunteer")
        done = _committed(spark, out, "outcomes", "volunteer")
    return done[0]


def insert_expenses(spark: SparkSession, folder: str, batch: DataFrame, stored: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Validated append of an expense batch: writes the new ``expenses`` table
    and rejected rows to ``quarantine``; returns one outcome per seq."""
    out = _out(spark, out_dir, "insert_expenses")
    done = _committed(spark, out, "outcomes", "expenses")
    if done is None:
        # Checked once; the quarantine and the new table are read from what was written.
        checked, _ = edits.insert_expenses(read_tables(spark, folder), batch, stored)
        outcomes = write_table(checked, f"{out}/outcomes")
        write_table(outcomes.where(F.col("error_code").isNotNull()), f"{out}/quarantine")
        columns = SPECS["expenses"].column_names
        accepted = outcomes.where(F.col("error_code").isNull())
        write_table(stored.select(*columns).unionByName(accepted.select(*columns)), f"{out}/expenses")
        done = _committed(spark, out, "outcomes", "expenses")
    return done[0]


def update_expenses(spark: SparkSession, folder: str, changes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Apply changes (``seq`` and the columns of an expense) to stored expenses by key: writes the
    new ``expenses`` table and the rejected changes with their code to ``quarantine``;
    returns the new table."""
    out = _out(spark, out_dir, "update_expenses")
    done = _committed(spark, out, "quarantine", "expenses")
    if done is None:
        t = read_tables(spark, folder)
        # Checked once; both outputs are read from what was written.
        checked = write_table(edits.check_updates(t, "expenses", changes), f"{out}/changes")
        write_table(checked.where(F.col("error_code").isNotNull()), f"{out}/quarantine")
        write_table(edits.apply_updates(t, "expenses", checked), f"{out}/expenses")
        done = _committed(spark, out, "quarantine", "expenses")
    return done[1]


def load_csv_exports(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the ten tables from the CSV exports ``<csv_dir>/<table>.csv``: accepted records go to
    ``<table>.parquet`` as typed tables, which :func:`read_tables` reads, the others with their
    text and reason to ``quarantine/<table>``. Returns ``table_name, record_key, error_code`` of every record."""
    out = _out(spark, out_dir, "load_csv_exports")
    outcomes = []
    for spec in STORED_TABLES:
        accepted, rejected = f"{out}/{spec.name}.parquet", f"{out}/quarantine/{spec.name}"
        if read_if_committed(spark, rejected) is None:
            # Records are read and parsed once. Few are rejected.
            records = write_table(load_csv(spark, spec.name, f"{csv_dir.rstrip('/')}/{spec.name}.csv"), f"{out}/records/{spec.name}")
            write_table(records.where(F.col("error_code").isNull()).select(*spec.column_names), accepted)
            write_table(records.where(F.col("error_code").isNotNull()), rejected)
        name, key = F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("record_key")
        outcomes += [spark.read.parquet(accepted).select(name, key, F.lit(None).cast("string").alias("error_code")),
                     spark.read.parquet(rejected).select(name, key, "error_code")]
    return reduce(DataFrame.unionByName, outcomes)


def build_consistent_copy(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Copy the ten tables so that every reference holds: writes ``<table>.parquet`` without the
    rows that lack a parent and all that depends on them, and these rows in full, with their
    cause, to ``quarantine/<table>``. Returns ``table_name, row_key, cause`` of every removed row.

    Tables are copied parents first, so each row is judged once, by parents already settled.
    """
    out = _out(spark, out_dir, "consistent_copy")
    given, kept = read_tables(spark, folder), read_tables(spark, out)
    removed = []
    for name in integrity.dependency_order():
        quarantine = f"{out}/quarantine/{name}"
        rows = given[name]
        if SPECS[name].references:
            if read_if_committed(spark, quarantine) is None:
                # Few parents are lost. Only references are shuffled to find them; the rows are then read and written where they are.
                lost = {c: write_table(parents, f"{out}/lost_parents/{name}/{c}")
                        for c, parents in integrity.lost_parents(rows, name, given, kept).items()}
                judged = integrity.flag_unsupported(rows, lost)
                write_table(judged.where(F.col("cause").isNull()).drop("cause"), f"{out}/{name}.parquet")
                write_table(judged.where(F.col("cause").isNotNull()), quarantine)
            removed.append(spark.read.parquet(quarantine).select(F.lit(name).alias("table_name"), F.col(SPECS[name].key).alias("row_key"), "cause"))
        elif read_if_committed(spark, f"{out}/{name}.parquet") is None:
            write_table(rows, f"{out}/{name}.parquet")
    return reduce(DataFrame.unionByName, removed)


def merge_duplicate_donors(spark: SparkSession, folder: str, records: DataFrame | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Merge donor records that share an email or a phone: writes the ``donor`` table with the kept
    records, the ``donation`` table with each merged id replaced by the kept one, and the removed
    records in full to ``archive``. ``records`` stand in for the stored donor table if given.
    Returns ``donor_id, kept_donor_id, gifts`` of every record, with the gifts to all records merged with it."""
    out = _out(spark, out_dir, "merge_duplicate_donors")
    done = _committed(spark, out, "merged", "donor", "archive", "donation")
    if done is None:
        t = read_tables(spark, folder)
        records = t.donor if records is None else records
        merged = write_table(donors.same_donors(records), f"{out}/merged")
        removed = merged.where(F.col("donor_id") != F.col("kept_donor_id"))
        write_table(records.join(removed, "donor_id", "left_anti").select(*records.columns), f"{out}/donor")
        write_table(records.join(removed, "donor_id", "left_semi").select(*records.columns), f"{out}/archive")
        moved = t.donation.join(removed, "donor_id", "left").withColumn("donor_id", F.coalesce("kept_donor_id", "donor_id"))
        write_table(moved.select(*t.donation.columns), f"{out}/donation")
        done = _committed(spark, out, "merged", "donor", "archive", "donation")
    merged, donation = done[0], done[3]
    gifts = donation.groupBy(F.col("donor_id").alias("kept_donor_id")).agg(F.count(F.lit(1)).alias("gifts"))
    return shape(merged.join(gifts, "kept_donor_id", "left").withColumn("gifts", F.coalesce("gifts", F.lit(0))),
                 "donor_id bigint, kept_donor_id bigint, gifts bigint")


def export_ngo_data(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Give every NGO a copy of all that concerns it: writes each table to ``<table>/package_ngo_id=<id>``,
    so an NGO's folders can be handed over or read alone. Returns the manifest: ``ngo_id, table_name,
    row_count``, counted from what was written, with 0 where an NGO has no such rows."""
    out = _out(spark, out_dir, "export_ngo_data")
    t = read_tables(spark, folder)

    def keep(name: str, rows: DataFrame) -> DataFrame:
        if not _committed(spark, out, name):
            # Ranges keep an NGO's rows in few files and spread a large NGO over several tasks.
            ranged = rows.repartitionByRange(packages.PACKAGE, SPECS[name].key)
            ranged.write.mode("overwrite").partitionBy(packages.PACKAGE).parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    counts = [rows.groupBy(F.col(packages.PACKAGE).alias("ngo_id")).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
              for name, rows in packages.ngo_packages(t, keep).items()]
    names = F.explode(F.array(*[F.lit(spec.name) for spec in STORED_TABLES])).alias("table_name")
    listed = t.ngo.where(F.col("ngo_id").isNotNull()).select("ngo_id").distinct().select("ngo_id", names)
    manifest = listed.join(reduce(DataFrame.unionByName, counts), ["ngo_id", "table_name"], "left")
    return shape(manifest.withColumn("row_count", F.coalesce("row_count", F.lit(0))), "ngo_id bigint, table_name string, row_count bigint")


def integrity_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Audit the stored tables: writes every violating row to ``audit`` (table,
    check, column, the row's key and offending value) and returns the number
    of violations per check, counted from the written audit table."""
    out = _out(spark, out_dir, "integrity_audit")
    audit = read_if_committed(spark, f"{out}/audit")
    if audit is None:
        audit = write_table(integrity.violating_rows(read_tables(spark, folder)), f"{out}/audit")
    return shape(integrity.count_violations(spark, audit), integrity.AUDIT_COLUMNS)


# Reports written by the nightly run, one folder each.
NIGHTLY = (
    "top_ngos", "volunteer_skill_ranking", "monthly_donation_trend", "project_financial_health",
    "project_financial_health_corrected", "donor_retention", "event_coverage", "staff_performance",
    "staff_performance_corrected", "expense_breakdown", "project_skill_quartiles", "ngo_efficiency",
    "ngo_efficiency_corrected", "payment_method_mix", "project_risk", "project_risk_corrected",
    "volunteer_cohorts", "donor_pareto", "task_completion", "salary_distribution", "seasonal_donations",
    "volunteer_engagement", "unfunded_projects", "ngo_impact", "project_donations", "volunteer_hours",
    "budget_utilization", "project_financial_report", "ngo_total_raised", "ngo_volunteer_count",
    "ngo_summary", "project_balance", "project_balance_report", "volunteer_status", "volunteer_history",
    "event_roster", "over_budget_projects", "staff_payroll", "top_donors_cumulative",
    "monthly_expense_change", "donor_tiers", "project_finance_dashboard", "ngo_scorecard",
    "volunteer_profile", "donor_segments", "orphan_references", "duplicate_signups",
    "project_expense_categories", "donor_lapse", "volunteer_no_shows", "donor_gift_cohorts",
)


def nightly_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Scheduled run: compute every report and keyed metric over the tables in
    ``folder`` and write each to ``<out_dir>/<report>``, after writing the
    aggregates they share to ``<out_dir>/_shared``. Reports already
    committed by an earlier, interrupted run are kept. Returns (report, rows)
    read back from the written folders."""
    out = _out(spark, out_dir, "nightly_reports")
    # The per-project, per-donor and per-volunteer aggregates that many
    # reports share are written once, so each fact table is aggregated once
    # per run rather than once per report.
    shared = {}
    for name, build in rollups.SHARED.items():
        path = f"{out}/_shared/{name}"
        kept = read_if_committed(spark, path)
        shared[name] = write_table(build(read_tables(spark, folder)), path) if kept is None else kept
    t = read_tables(spark, folder).with_shared(**shared)
    counts = []
    for name in NIGHTLY:
        path = f"{out}/{name}"
        done = read_if_committed(spark, path)
        if done is None:
            done = write_table(getattr(reports, name)(spark, folder, tables=t), path)
        counts.append(done.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, counts)
