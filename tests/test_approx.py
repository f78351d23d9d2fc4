"""Approximate distinct counts stay within 5% of the exact counts, and exact where there is none."""

from almoner.operators import organisations, volunteers
from almoner.sources.tables import read_tables


def test_ngo_reach_within_bound(spark, data_dir):
    t = read_tables(spark, str(data_dir / "sf0.01"))
    exact = {r["ngo_id"]: r["volunteer_count"] for r in organisations.ngo_volunteer_count(t).collect()}
    est = {r["ngo_id"]: r["volunteer_estimate"] for r in organisations.approx_ngo_volunteer_reach(t).collect()}
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(est[k] - e) <= 0.05 * e
        assert (est[k] == 0) == (e == 0)


def test_project_skill_estimates_within_bound(spark, data_dir):
    t = read_tables(spark, str(data_dir / "sf0.01"))
    exact = {(r["project_id"], r["skills"]): r["volunteers_with_skill"]
             for r in volunteers.project_skill_quartiles(t).collect()}
    est = {(r["project_id"], r["skills"]): r["volunteer_estimate"]
           for r in volunteers.approx_project_skill_volunteers(t).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - e) <= 0.05 * e for k, e in exact.items())
