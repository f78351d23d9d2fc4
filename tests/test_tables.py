"""The table bundle: lazy reads, swapped tables and shared aggregates."""

from almoner.operators import organisations, rollups
from almoner.sources.tables import read_tables


def test_reports_take_shared_aggregates_and_replace_drops_them(spark, data_dir):
    t = read_tables(spark, str(data_dir / "sf0.001"))
    assert organisations.top_ngos(t).count() > 0
    # An empty stand-in for the per-project donation sums: a report that
    # takes it from the bundle finds no money raised anywhere.
    empty = rollups.donations_by_project(t).limit(0)
    shared = t.with_shared(donations_by_project=empty)
    assert shared.shared("donations_by_project") is empty
    assert organisations.top_ngos(shared).count() == 0
    swapped = shared.replace(donation=t.donation)
    assert swapped.shared("donations_by_project") is None
    assert organisations.top_ngos(swapped).count() > 0


def test_every_shared_aggregate_builds_from_the_tables(spark, data_dir):
    t = read_tables(spark, str(data_dir / "odd"))
    for name, build in rollups.SHARED.items():
        assert build(t).columns, name
