"""Rows that depend on others: references of the largest table, and packages built from stored tables."""

from almoner.operators import packages
from tests.fixture import hand_tables


def test_packages_read_what_was_stored(spark):
    stored = []

    def keep(name, rows):
        stored.append(name)
        return rows.limit(0) if name == "event_volunteers" else rows

    found = packages.ngo_packages(hand_tables(spark), keep)
    assert sorted(stored) == sorted(found) and len(stored) == 10
    assert found["volunteer"].count() == 0 and found["donor"].count() == 3
