"""Work on sign-ups is dealt out to as many tasks as their number needs."""

import pytest

from almoner.operators import spread
from almoner.plans import reports


@pytest.mark.parametrize("name", [
    "event_invitations",
    "ngo_scorecard",
    "ngo_annual_statement",
    "ngo_summary",
    "ngo_volunteer_count",
    "project_skill_quartiles",
    "duplicate_signups",
    "volunteer_engagement",
    "volunteer_profile",
])
def test_tasks_follow_the_number_of_signups(spark, data_dir, monkeypatch, capsys, name):
    monkeypatch.setattr(spread, "FEW_ROWS", 4321)
    folder = str(data_dir / "sf0.01")
    tasks = -(-spark.read.parquet(f"{folder}/event_volunteers.parquet").count() // 4321)
    getattr(reports, name)(spark, folder).explain()
    assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_task_count_is_bounded_by_rows():
    assert [spread.task_count(n) for n in (0, 1, 100_001, 50_000_000, 1_000_000_000)] == [1, 1, 2, 200, 500]


def test_profiles_are_joined_unsorted(spark, data_dir, capsys):
    reports.volunteer_profile(spark, str(data_dir / "sf0.01")).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
