"""The SQL functions return what the keyed metrics return, unknown ids included."""

from decimal import Decimal as D

from almoner.operators import finance, organisations, volunteers
from almoner.plans import sql
from tests.fixture import frame, hand_tables


def test_sql_functions_equal_metrics(spark):
    t = hand_tables(spark)
    sql.register(spark, t)
    ids = [1, 2, 3, 99]
    spark.createDataFrame([(i,) for i in ids], "id bigint").createOrReplaceTempView("ids")
    got = {r["id"]: tuple(r)[1:] for r in spark.sql(
        "SELECT id, get_project_donations(id), get_budget_utilization(id), get_project_balance(id), "
        "get_volunteer_hours(id), get_volunteer_status(id), get_ngo_total_raised(id), get_ngo_volunteer_count(id) "
        "FROM ids").collect()}

    def metric(df, key, col):
        return {r[key]: r[col] for r in df.collect()}

    want_cols = [
        metric(finance.project_donations(t, ids), "project_id", "total_donations"),
        metric(finance.budget_utilization(t, ids), "project_id", "utilization_pct"),
        metric(finance.project_balance(t, ids), "project_id", "balance"),
        metric(volunteers.volunteer_hours(t, ids), "volunteer_id", "total_hours"),
        metric(volunteers.volunteer_status(t, ids), "volunteer_id", "status"),
        metric(organisations.ngo_total_raised(t, ids), "ngo_id", "total_raised"),
        metric(organisations.ngo_volunteer_count(t, ids), "ngo_id", "volunteer_count"),
    ]
    assert got == {i: tuple(c[i] for c in want_cols) for i in ids}


def test_table_functions_list_what_the_metrics_list(spark):
    t = hand_tables(spark)
    sql.register(spark, t)
    for call, metric, ids in (("get_event_roster", volunteers.event_roster, [1, 2, 99]), ("get_staff_payroll", organisations.staff_payroll, [1, 2])):
        want = sorted(map(str, metric(t, ids).collect()))
        assert sorted(str(r) for i in ids for r in spark.sql(f"SELECT * FROM {call}({i})").collect()) == want
        listed = ", ".join(f"({i})" for i in ids)
        assert sorted(map(str, spark.sql(f"SELECT f.* FROM VALUES {listed} AS ids(id), LATERAL {call}(ids.id) f").collect())) == want
    assert [tuple(r) for r in spark.sql("SELECT * FROM get_staff_payroll(99)").collect()] == [(99, None, None, None, None, 0, 0, None)]


def test_budget_use_is_exact_for_large_totals(spark):
    t = hand_tables(spark)
    projects = [dict(project_id=i, ngo_id=1, staff_id=1, name="p", budget=D(b)) for i, b in enumerate(["0.03", "0.07", "-3", "9999999999999.99", "800"])]
    spent = [(0, "9999999999999.99"), (0, "9999999999999.98"), (1, "9999999999999.99"), (2, "20"), (3, "0.01"), (4, "0.04"), (4, "-0.08")]
    expenses = [dict(expense_id=i, project_id=p, staff_id=1, amount=D(a)) for i, (p, a) in enumerate(spent)]
    t = t.replace(projects=frame(spark, "projects", projects), expenses=frame(spark, "expenses", expenses))
    sql.register(spark, t)
    got = {tuple(r) for r in spark.sql("SELECT project_id, get_budget_utilization(project_id) FROM projects").collect()}
    assert got == {tuple(r) for r in finance.budget_utilization(t).collect()}
    assert (0, D("66666666666666566.67")) in got and (4, D("-0.01")) in got
