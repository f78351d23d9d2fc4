"""Project finance: health, risk, budget use, balances and expense reports.

Donations and expenses are aggregated per project before they meet, so a
project's donations are never multiplied by its expenses. The "as reported"
variants add each project's distinct amounts (equal amounts once), which is
what the original reports printed; the corrected variants give true sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.exprs import (balance_status, div_round, full_name, pct,
                                     risk_level, shape)
from almoner.operators.browse import browse
from almoner.operators import rollups
from almoner.operators.keys import IdSet, requested
from almoner.operators.ordered import running
from almoner.sources.tables import Tables

HEALTH_COLUMNS = (
    "project_id bigint, project_name string, budget decimal(15,2), total_donated decimal(25,2), "
    "total_expenses decimal(25,2), net_balance decimal(26,2), funding_pct decimal(25,2), "
    "financial_status string"
)


def project_financial_health(t: Tables, corrected: bool = False) -> DataFrame:
    """Per project: budget, donated, spent, net, funding pct of budget and a status.

    By default donated and spent add each project's distinct amounts, as the
    original report did; ``corrected=True`` adds every row.
    """
    m = rollups.project_money(t, distinct_amounts=not corrected)
    net = F.col("donated") - F.col("spent")
    out = m.select(
        "project_id", F.col("name").alias("project_name"), "budget",
        F.col("donated").alias("total_donated"), F.col("spent").alias("total_expenses"),
        net.alias("net_balance"),
        pct("donated", "budget").alias("funding_pct"),
        balance_status(net).alias("financial_status"),
    )
    return shape(out, HEALTH_COLUMNS).orderBy(F.col("net_balance").desc(), "project_id")


RISK_COLUMNS = (
    "project_id bigint, name string, total_donations decimal(25,2), total_expenses decimal(25,2), "
    "expense_ratio_pct decimal(38,2), risk_level string"
)


def project_risk(t: Tables, corrected: bool = False) -> DataFrame:
    """Per project: spending as a pct of donations and a four-level risk label
    decided on the exact, unrounded ratio. No donations means HEALTHY."""
    m = rollups.project_money(t, distinct_amounts=not corrected)
    out = m.select(
        "project_id", "name",
        F.col("donated").alias("total_donations"), F.col("spent").alias("total_expenses"),
        pct("spent", "donated").alias("expense_ratio_pct"),
        risk_level("spent", "donated").alias("risk_level"),
    )
    return shape(out, RISK_COLUMNS).orderBy(F.col("expense_ratio_pct").desc_nulls_last(), "project_id")


def project_donations(t: Tables, ids: IdSet = None) -> DataFrame:
    """Total donation money per requested project id; 0 when there is none."""
    keys = requested(t, ids, "projects", "project_id")
    sums = rollups.donations_by_project(t).select("project_id", "donated")
    out = keys.join(sums, "project_id", "left").select(
        "project_id", F.coalesce("donated", F.lit(0)).alias("total_donations"))
    return shape(out, "project_id bigint, total_donations decimal(25,2)")


def budget_utilization(t: Tables, ids: IdSet = None) -> DataFrame:
    """Spent as a pct of budget per requested project; 0 when the budget is 0,
    NULL or the id unknown."""
    keys = requested(t, ids, "projects", "project_id")
    spent = rollups.expenses_by_project(t).select("project_id", "spent")
    out = (keys.join(t.projects.select("project_id", "budget"), "project_id", "left")
           .join(spent, "project_id", "left")
           .select("project_id",
                   F.coalesce(pct(F.coalesce("spent", F.lit(0)), "budget"), F.lit(0))
                   .alias("utilization_pct")))
    return shape(out, "project_id bigint, utilization_pct decimal(38,2)")


def _keyed_balance(t: Tables, ids: IdSet) -> DataFrame:
    keys = requested(t, ids, "projects", "project_id")
    m = rollups.project_money(t).withColumn("found", F.lit(True))
    return keys.join(m, "project_id", "left").withColumn(
        "found", F.coalesce("found", F.lit(False)))


def project_financial_report(t: Tables, ids: IdSet = None) -> DataFrame:
    """Per requested project: found, name, budget, true donated and spent, net
    and PROFITABLE / DEFICIT / BREAK-EVEN; unknown ids are found = false."""
    b = _keyed_balance(t, ids)
    net = F.col("donated") - F.col("spent")
    out = b.select(
        "project_id", "found", "name", "budget",
        F.col("donated").alias("total_donated"), F.col("spent").alias("total_expenses"),
        net.alias("net_balance"),
        F.when(F.col("found"), balance_status(net)).alias("status"),
    )
    return shape(out, "project_id bigint, found boolean, name string, budget decimal(15,2), "
                      "total_donated decimal(25,2), total_expenses decimal(25,2), "
                      "net_balance decimal(26,2), status string")


def project_balance(t: Tables, ids: IdSet = None) -> DataFrame:
    """Donations minus expenses per requested project; NULL for unknown ids."""
    b = _keyed_balance(t, ids)
    return shape(b.select("project_id", (F.col("donated") - F.col("spent")).alias("balance")),
                 "project_id bigint, balance decimal(26,2)")


def project_balance_report(t: Tables, ids: IdSet = None) -> DataFrame:
    """Balance per requested project, a loss labelled NEGATIVE BALANCE."""
    b = _keyed_balance(t, ids)
    bal = F.col("donated") - F.col("spent")
    out = b.select("project_id", "found", "name", bal.alias("balance"),
                   F.when(F.col("found"), balance_status(bal, "NEGATIVE BALANCE")).alias("status"))
    return shape(out, "project_id bigint, found boolean, name string, balance decimal(26,2), status string")


def over_budget_projects(t: Tables) -> DataFrame:
    """Projects that spent strictly more than a non-NULL budget, with the deficit
    and how many such projects there are."""
    m = rollups.project_money(t)
    over = m.where(F.col("budget").isNotNull() & (F.col("spent") > F.col("budget")))
    count = over.agg(F.count(F.lit(1))).scalar()
    out = over.select("project_id", "name", "budget", F.col("spent").alias("total_expenses"),
                      (F.col("spent") - F.col("budget")).alias("deficit"),
                      count.alias("over_budget_count"))
    return shape(out, "project_id bigint, name string, budget decimal(15,2), total_expenses decimal(25,2), "
                      "deficit decimal(26,2), over_budget_count bigint").orderBy(
        F.col("deficit").desc(), "project_id")


def monthly_expense_change(t: Tables) -> DataFrame:
    """Expense total and count per yyyy-MM and the change from the previous
    month row; the first row is compared with 0, NULL dates form a last row."""
    monthly = (t.expenses.groupBy(F.date_format("expense_date", "yyyy-MM").alias("month"))
               .agg(F.sum("amount").alias("monthly_total"), F.count(F.lit(1)).alias("expense_count")))
    # One row per calendar month: bounded by the span of dates, not by volume.
    w = Window.orderBy(F.col("month").asc_nulls_last())
    prev = F.lag("monthly_total", 1, 0).over(w)
    out = monthly.withColumn("change", F.col("monthly_total") - prev)
    return shape(out, "month string, monthly_total decimal(25,2), expense_count bigint, "
                      "change decimal(26,2)").orderBy(F.col("month").asc_nulls_last())


def expense_breakdown(t: Tables) -> DataFrame:
    """Per non-NULL category: count, total, share of all spending (NULL category
    included in the whole), average and largest expense."""
    grand = t.expenses.agg(F.sum("amount")).scalar()
    cats = (t.expenses.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("expense_count"),
                 F.sum("amount").alias("cat_total"),
                 F.count("amount").alias("amounts"),
                 F.max("amount").alias("max_single_expense")))
    out = cats.select("category", "expense_count", "cat_total",
                      pct("cat_total", grand).alias("pct_of_total"),
                      div_round("cat_total", "amounts").alias("avg_expense_amount"),
                      "max_single_expense")
    return shape(out, "category string, expense_count bigint, cat_total decimal(25,2), "
                      "pct_of_total decimal(25,2), avg_expense_amount decimal(25,2), "
                      "max_single_expense decimal(15,2)").orderBy(F.col("cat_total").desc_nulls_first(),
                                                                  "category")


def project_finance_dashboard(t: Tables) -> DataFrame:
    """One row per project: true donated and spent, balance, budget use, funding,
    risk label and whether spending passed the budget."""
    m = rollups.project_money(t)
    out = m.select(
        "project_id", "budget", "donated", "spent",
        (F.col("donated") - F.col("spent")).alias("balance"),
        F.coalesce(pct("spent", "budget"), F.lit(0)).alias("utilization_pct"),
        pct("donated", "budget").alias("funding_pct"),
        risk_level("spent", "donated").alias("risk_level"),
        F.coalesce(F.col("spent") > F.col("budget"), F.lit(False)).alias("over_budget"),
    )
    return shape(out, "project_id bigint, budget decimal(15,2), donated decimal(25,2), spent decimal(25,2), "
                      "balance decimal(26,2), utilization_pct decimal(38,2), funding_pct decimal(38,2), "
                      "risk_level string, over_budget boolean")


def unfunded_projects(t: Tables) -> DataFrame:
    """Projects with a known NGO and manager that no donation row names."""
    p = (t.projects.join(t.donation.select("project_id").distinct(), "project_id", "left_anti")
         .join(t.ngo.select("ngo_id", F.col("name").alias("ngo_name")), "ngo_id")
         .join(t.staff.select("staff_id", full_name().alias("manager")), "staff_id"))
    return shape(p, "project_id bigint, name string, start_date timestamp_ntz, end_date timestamp_ntz, "
                    "budget decimal(15,2), ngo_name string, manager string").orderBy(
        F.col("budget").desc_nulls_first(), "project_id")


def project_expense_categories(t: Tables) -> DataFrame:
    """Per project and exact expense category (NULL is one category): count,
    total and the category's share of the project's spending."""
    cats = t.expenses.groupBy("project_id", "category").agg(
        F.count(F.lit(1)).alias("expense_count"), F.sum("amount").alias("category_total"))
    per_project = cats.groupBy("project_id").agg(F.sum("category_total").alias("_project_total"))
    per_project = per_project.select(F.col("project_id").alias("_p"), "_project_total")
    out = (cats.join(per_project, F.col("project_id") == F.col("_p"))
           .withColumn("pct_of_project", pct("category_total", "_project_total")))
    return shape(out, "project_id bigint, category string, expense_count bigint, category_total decimal(25,2), "
                      "pct_of_project decimal(25,2)").orderBy("project_id", F.col("category_total").desc_nulls_first(),
                                                               F.col("category").asc_nulls_last())


def search_expenses(t: Tables, project_id: int, category: str, start: str, end: str) -> DataFrame:
    """Expenses of a project in an exact category dated from ``start`` up to but not on
    ``end``, with project and staff names; a name is NULL when its id is unknown."""
    found = browse(t, "expenses", equals={"project_id": project_id, "category": category}, between={"expense_date": (start, end)})
    named = (found.join(t.projects.select("project_id", F.col("name").alias("project_name")), "project_id", "left")
             .join(t.staff.select("staff_id", full_name().alias("staff_name")), "staff_id", "left"))
    return shape(named, "expense_id bigint, project_id bigint, project_name string, staff_id bigint, staff_name string, "
                        "amount decimal(15,2), expense_date timestamp_ntz, category string, description string")


def project_cash_shortfalls(t: Tables) -> DataFrame:
    """Projects that at some time had spent more than they had received: the first such day,
    the lowest balance with its first day, and the balance at the end.

    A day's gifts and expenses count together, whatever their time or status; rows without a
    date or an amount count nowhere. Both tables are summed by project and day before they
    meet, so a project's timeline has one row a day at most.
    """
    def daily(rows: DataFrame, date: str, amount: Column) -> DataFrame:
        return (rows.where(F.col(date).isNotNull() & F.col("amount").isNotNull())
                .groupBy("project_id", F.col(date).cast("date").alias("day")).agg(F.sum(amount).cast("decimal(26,2)").alias("change")))

    changes = daily(t.donation, "donation_date", F.col("amount")).unionByName(daily(t.expenses, "expense_date", -F.col("amount")))
    days = changes.groupBy("project_id", "day").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("project_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = days.withColumn("balance", F.sum("change").over(so_far))
    lowest = (timeline.groupBy("project_id").agg(
        F.min(F.when(F.col("balance") < 0, F.col("day"))).alias("first_short_date"),
        F.min(F.struct("balance", "day")).alias("lowest"), F.sum("change").alias("final_balance"))
        .where(F.col("first_short_date").isNotNull()))
    out = t.projects.select("project_id", "name").join(lowest, "project_id").select(
        "project_id", "name", "first_short_date", F.col("lowest.balance").alias("lowest_balance"),
        F.col("lowest.day").alias("lowest_date"), "final_balance")
    return shape(out, "project_id bigint, name string, first_short_date date, lowest_balance decimal(26,2), "
                      "lowest_date date, final_balance decimal(26,2)")


def trace_gifts_to_expenses(t: Tables) -> DataFrame:
    """Which expenses of its project each gift paid for: one row per gift and expense with money in common.

    Both sides are laid end to end in order of date, then id: the n-th cent given pays the
    n-th cent spent. Rows without a date and amounts of 0 or less count nowhere. Every place
    where a gift or an expense ends closes one stretch of money, which belongs to the next
    gift and the next expense to end. So there are at most as many stretches as rows, and no
    gift is ever compared with all expenses, however large its project.
    """
    def paid(rows: DataFrame, side: str, date: str, key: str, donor: Column, category: Column) -> DataFrame:
        return rows.where(F.col(date).isNotNull() & (F.col("amount") > 0)).select(
            "project_id", F.lit(side).alias("side"), F.col(date).alias("at"), F.col(key).alias("id"),
            donor.cast("bigint").alias("donor_id"), category.cast("string").alias("category"), F.col("amount").cast("decimal(25,2)").alias("amount"))

    money = (paid(t.donation, "gift", "donation_date", "donation_id", F.col("donor_id"), F.lit(None))
             .unionByName(paid(t.expenses, "cost", "expense_date", "expense_id", F.lit(None), F.col("category"))))
    laid = running(money, "amount", [F.col("at"), F.col("id"), F.col("amount")], "upto", partition_by=["project_id", "side"])

    # Going down from the last cent, the next to end is the one with the largest negated end so far.
    item = F.struct((-F.col("upto")).alias("below"), "id", "donor_id", "category", "amount")
    ends = laid.groupBy("project_id", "upto").agg(F.max(F.when(F.col("side") == "gift", item)).alias("gift"),
                                                  F.max(F.when(F.col("side") == "cost", item)).alias("cost"))
    for side in ("gift", "cost"):
        ends = running(ends, side, [F.col("upto").desc()], f"next_{side}", partition_by=["project_id"], how="max")
    gift, cost = F.col("next_gift"), F.col("next_cost")
    first = F.greatest(-gift["below"] - gift["amount"], -cost["below"] - cost["amount"])
    out = ends.where(gift.isNotNull() & cost.isNotNull()).select(
        "project_id", gift["id"].alias("donation_id"), cost["id"].alias("expense_id"), gift["donor_id"].alias("donor_id"),
        cost["category"].alias("category"), (F.col("upto") - first).alias("amount_used"))
    return shape(out, "project_id bigint, donation_id bigint, expense_id bigint, donor_id bigint, category string, amount_used decimal(15,2)")
