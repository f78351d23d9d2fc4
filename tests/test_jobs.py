"""Writing jobs: outputs on disk, quarantine, and reruns that apply nothing twice."""

from pyspark.sql import functions as F

from almoner.plans import jobs
from almoner.sources.tables import read_tables


def test_load_donation_intake_splits_accepted_and_quarantine(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.01")
    result = jobs.load_donation_intake(spark, folder, out_dir=scratch)
    accepted = spark.read.parquet(f"{scratch}/accepted")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    seqs = read_tables(spark, folder).donation_intake.select("seq").distinct().count()
    assert accepted.count() + quarantine.count() == seqs == result.count()
    assert quarantine.where(F.col("error_code").isNull()).count() == 0
    assert accepted.schema["amount"].dataType.simpleString() == "decimal(15,2)"


def test_insert_donations_rerun_applies_nothing_twice(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.01")
    first = sorted(tuple(r) for r in jobs.insert_donations(spark, folder, out_dir=scratch).collect())
    again = sorted(tuple(r) for r in jobs.insert_donations(spark, folder, out_dir=scratch).collect())
    assert first == again
    table = spark.read.parquet(f"{scratch}/donation")
    assert table.count() == table.select("donation_id").distinct().count()
    accepted = sum(1 for r in first if r[-1] is None)
    assert table.count() == read_tables(spark, folder).donation.count() + accepted


def test_register_volunteers_job_writes_new_signups(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.01")
    outcomes = jobs.register_volunteers(spark, folder, out_dir=scratch)
    inserted = outcomes.where(F.col("outcome") == "INSERTED").count()
    table = spark.read.parquet(f"{scratch}/event_volunteers")
    assert table.count() == read_tables(spark, folder).event_volunteers.count() + inserted
    assert table.count() == table.select("ev_id").distinct().count()


def test_integrity_audit_rows_match_counts(spark, data_dir, scratch):
    counts = jobs.integrity_audit(spark, str(data_dir / "odd"), out_dir=scratch)
    rows = spark.read.parquet(f"{scratch}/audit")
    assert counts.count() == 41
    assert counts.agg(F.sum("violations")).collect()[0][0] == rows.count()


def test_nightly_reports_writes_every_report(spark, data_dir, scratch):
    summary = {r["report"]: r["rows"] for r in jobs.nightly_reports(spark, str(data_dir / "sf0.001"),
                                                                    out_dir=scratch).collect()}
    assert set(summary) == set(jobs.NIGHTLY)
    assert summary["top_ngos"] == spark.read.parquet(f"{scratch}/top_ngos").count() > 0


def test_nightly_reports_equal_the_reports_computed_alone(spark, data_dir, scratch):
    # The nightly run hands precomputed shared aggregates to every report;
    # each written report must hold exactly the rows the report has alone.
    from almoner.plans import reports
    from tests.compare import diff
    folder = str(data_dir / "odd")
    jobs.nightly_reports(spark, folder, out_dir=scratch).collect()
    for name in jobs.NIGHTLY:
        alone = getattr(reports, name)(spark, folder)
        written = spark.read.parquet(f"{scratch}/{name}")
        got = [tuple(r) for r in written.collect()]
        assert diff(got, written.columns, [tuple(r) for r in alone.collect()], alone.columns) == "", name
