"""Physical plans: filters and columns reach the scan, top-k stays a top-k,
and no report runs Python per row."""

import pytest

from almoner.plans import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_search_pushes_filters_and_prunes_columns(spark, folder):
    p = plan(reports.search_donations(spark, folder))
    assert "PushedFilters: [IsNotNull(payment_method), IsNotNull(status), IsNotNull(donation_date), " \
           "EqualTo(payment_method,C" in p
    assert "donation_comment" not in p


def test_top_k_is_planned_as_top_k(spark, folder):
    assert "TakeOrderedAndProject" in plan(reports.top_ngos(spark, folder))
    assert "TakeOrderedAndProject" in plan(reports.volunteer_engagement(spark, folder))


def test_engaged_volunteers_are_found_before_their_names(spark, folder):
    assert plan(reports.volunteer_engagement(spark, folder)).count("TakeOrderedAndProject") == 2


def test_scans_read_only_needed_columns(spark, folder):
    p = plan(reports.event_coverage(spark, folder))
    assert "FileScan parquet [event_id#" in p and "ev_id#" not in p
    assert "description" not in p


REPORTS = [name for name in dir(reports) if not name.startswith("_") and callable(getattr(reports, name))
           and getattr(reports, name).__module__ == reports.__name__]


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_in_reports(spark, folder, name):
    p = plan(getattr(reports, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p
