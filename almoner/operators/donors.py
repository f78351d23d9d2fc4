"""Donor and donation reports: retention, Pareto, tiers, payment mix and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.exprs import div_round, donor_category, donor_tier, pct, shape
from almoner.operators import ordered, rollups
from almoner.operators.components import connected_components
from almoner.sources.tables import Tables


def _top_donors(t: Tables, n: int) -> DataFrame:
    # Top-n: Spark plans this as a per-partition top-n and a merge of n rows each.
    totals = rollups.donor_totals(t)
    top = totals.orderBy(F.col("total").desc_nulls_first(), "donor_id").limit(n)
    # At most n rows from here on.
    w = Window.orderBy(F.col("total").desc_nulls_first(), "donor_id")
    return top.withColumn("position", F.row_number().over(w))


def top_donors_cumulative(t: Tables, n: int = 10) -> DataFrame:
    """The n largest donors by total (NULL totals first) with a row-by-row
    running total that turns NULL once a NULL total has been passed."""
    top = _top_donors(t, n)
    upto = (Window.orderBy(F.col("total").desc_nulls_first(), "donor_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nulls_seen = F.sum(F.col("total").isNull().cast("int")).over(upto)
    out = top.select("position", "donor_id", "name", "donor_type", F.col("total").alias("total_donated"),
                     F.when(nulls_seen == 0, F.sum("total").over(upto)).alias("cumulative"))
    return shape(out, "position int, donor_id bigint, name string, donor_type string, "
                      "total_donated decimal(25,2), cumulative decimal(35,2)").orderBy("position")


def donor_tiers(t: Tables, n: int | None = 10) -> DataFrame:
    """Top n donors (every donor when n is None) with a PLATINUM / GOLD /
    SILVER / BRONZE tier and the number of donors processed."""
    if n is not None:
        top = _top_donors(t, n)
        processed = F.count(F.lit(1)).over(Window.partitionBy())
    else:
        totals = rollups.donor_totals(t).withColumn("_one", F.lit(1).cast("bigint"))
        top = ordered.running(totals, "_one", [F.col("total").desc_nulls_first(), F.col("donor_id").asc()],
                              "position")
        processed = rollups.donor_totals(t).agg(F.count(F.lit(1))).scalar()
    out = top.select("position", "donor_id", "name", F.col("total").alias("total_amount"),
                     donor_tier("total").alias("category"), processed.alias("donors_processed"))
    return shape(out, "position int, donor_id bigint, name string, total_amount decimal(25,2), "
                      "category string, donors_processed bigint").orderBy("position")


def _with_pareto(totals: DataFrame) -> DataFrame:
    """Add running_total (sum of every total >= this one; ties share it) and
    cumulative_pct of the sum of all non-NULL totals."""
    grand = totals.agg(F.sum("total")).scalar()
    # Distinct totals first: tied donors share one running value and a hot
    # total (many donors giving the same) is one row, not one task.
    values = (totals.where(F.col("total").isNotNull()).groupBy("total")
              .agg(F.sum("total").alias("_sum")))
    running = ordered.running(values, "_sum", [F.col("total").desc()], "running_total")
    running = running.select(F.col("total").alias("_t"), "running_total")
    out = totals.join(running, F.col("total") == F.col("_t"), "left").drop("_t")
    return out.withColumn("cumulative_pct", pct("running_total", grand))


def donor_pareto(t: Tables) -> DataFrame:
    """Each giving donor's total, the running total from the largest donor
    down, its share of all money and a TOP 80% / LONG TAIL segment."""
    out = _with_pareto(rollups.donor_totals(t))
    seg = F.when(F.col("cumulative_pct") <= 80, "TOP 80%").otherwise("LONG TAIL")
    out = out.select("donor_id", "name", "donor_type", F.col("total").alias("total_donated"),
                     "running_total", "cumulative_pct", seg.alias("pareto_segment"))
    return shape(out, "donor_id bigint, name string, donor_type string, total_donated decimal(25,2), "
                      "running_total decimal(35,2), cumulative_pct decimal(38,2), pareto_segment string"
                 ).orderBy(F.col("total_donated").desc_nulls_first(), "donor_id")


def donor_retention(t: Tables) -> DataFrame:
    """Giving donors by gift count (ONE-TIME, REGULAR, LOYAL): donors, money and
    average per donor."""
    totals = rollups.donor_totals(t).withColumn("donor_category", donor_category("gifts"))
    out = (totals.groupBy("donor_category")
           .agg(F.count(F.lit(1)).alias("donor_count"), F.sum("total").alias("total_contributed"),
                F.count("total").alias("_with_total"))
           .withColumn("avg_contribution", div_round("total_contributed", "_with_total")))
    return shape(out, "donor_category string, donor_count bigint, total_contributed decimal(35,2), "
                      "avg_contribution decimal(35,2)").orderBy(F.col("total_contributed").desc_nulls_first())


def donor_segments(t: Tables) -> DataFrame:
    """One row per giving donor: gifts, total, retention category, value tier
    and Pareto segment."""
    out = _with_pareto(rollups.donor_totals(t))
    seg = F.when(F.col("cumulative_pct") <= 80, "TOP 80%").otherwise("LONG TAIL")
    out = out.select("donor_id", "gifts", "total", donor_category("gifts").alias("category"),
                     donor_tier("total").alias("tier"), seg.alias("pareto_segment"))
    return shape(out, "donor_id bigint, gifts bigint, total decimal(25,2), category string, tier string, "
                      "pareto_segment string")


def payment_method_mix(t: Tables) -> DataFrame:
    """Donation count and money per (donor type, payment method), with the
    method's share of the type's transactions (a share of counts)."""
    # Pre-aggregate per donor first: frequent donors shrink to a few rows.
    per_donor = t.donation.groupBy("donor_id", "payment_method").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    typed = per_donor.join(t.donor.select("donor_id", "donor_type"), "donor_id")
    mix = typed.groupBy("donor_type", "payment_method").agg(
        F.sum("n").alias("transaction_count"), F.sum("amount").alias("total_amount"))
    per_type = mix.groupBy("donor_type").agg(F.sum("transaction_count").alias("_type_n"))
    per_type = per_type.select(F.col("donor_type").alias("_dt"), "_type_n")
    out = (mix.join(per_type, F.col("donor_type").eqNullSafe(F.col("_dt")))
           .withColumn("pct_within_type", pct("transaction_count", "_type_n")))
    return shape(out, "donor_type string, payment_method string, transaction_count bigint, "
                      "total_amount decimal(25,2), pct_within_type decimal(20,2)").orderBy(
        F.col("donor_type").asc_nulls_last(), F.col("total_amount").desc_nulls_first(),
        F.col("payment_method").asc_nulls_last())


def monthly_donation_trend(t: Tables) -> DataFrame:
    """Monthly donation totals with a running sum inside the year, a three-row
    moving average and growth over the previous month row."""
    d = F.col("donation_date")
    monthly = (t.donation.groupBy(F.date_format(d, "yyyy").alias("yr"), F.date_format(d, "MM").alias("mo"))
               .agg(F.sum("amount").alias("monthly_total"), F.count(F.lit(1)).alias("donation_count")))
    # Windows over month rows: one row per calendar month, bounded by the date span.
    by_year = (Window.partitionBy("yr").orderBy(F.col("mo").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    order = [F.col("yr").asc_nulls_last(), F.col("mo").asc_nulls_last()]
    last3 = Window.orderBy(*order).rowsBetween(-2, Window.currentRow)
    prev = F.lag("monthly_total", 1).over(Window.orderBy(*order))
    out = monthly.select(
        "yr", "mo", "monthly_total", "donation_count",
        F.sum("monthly_total").over(by_year).alias("cumulative_yearly"),
        div_round(F.sum("monthly_total").over(last3), F.count("monthly_total").over(last3)).alias("moving_avg_3mo"),
        pct(F.col("monthly_total") - prev, prev).alias("growth_rate_pct"),
    )
    return shape(out, "yr string, mo string, monthly_total decimal(25,2), donation_count bigint, "
                      "cumulative_yearly decimal(35,2), moving_avg_3mo decimal(25,2), "
                      "growth_rate_pct decimal(25,2)").orderBy(*order)


def seasonal_donations(t: Tables) -> DataFrame:
    """Donation money per year split into calendar quarters (an empty quarter
    is 0) with the annual total."""
    d = F.col("donation_date")
    q = F.quarter(d)
    quarters = [F.sum(F.when(q == k, F.col("amount")).otherwise(F.lit(0))).alias(f"q{k}") for k in range(1, 5)]
    out = (t.donation.groupBy(F.date_format(d, "yyyy").alias("year"))
           .agg(*quarters, F.sum("amount").alias("annual_total")))
    return shape(out, "year string, q1 decimal(25,2), q2 decimal(25,2), q3 decimal(25,2), q4 decimal(25,2), "
                      "annual_total decimal(25,2)").orderBy(F.col("year").asc_nulls_last())


def search_donations(t: Tables, payment_method: str | None = None, status: str | None = None,
                     date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Browse donations by exact payment method and status and a date range
    [date_from, date_to), with the donor's name (NULL for unknown donors).
    A filter left as None is not applied."""
    d = t.donation
    if payment_method is not None:
        d = d.where(F.col("payment_method") == payment_method)
    if status is not None:
        d = d.where(F.col("status") == status)
    if date_from is not None:
        d = d.where(F.col("donation_date") >= F.lit(date_from).cast("timestamp_ntz"))
    if date_to is not None:
        d = d.where(F.col("donation_date") < F.lit(date_to).cast("timestamp_ntz"))
    out = d.join(t.donor.select("donor_id", F.col("name").alias("donor_name")), "donor_id", "left")
    return shape(out, "donation_id bigint, donor_id bigint, donor_name string, project_id bigint, "
                      "donation_date timestamp_ntz, amount decimal(15,2), payment_method string, "
                      "status string").orderBy(F.col("donation_date").desc(), "donation_id")


def donor_lapse(t: Tables, as_of: str = "2025-12-31", days: int = 365) -> DataFrame:
    """Known donors whose latest dated gift is more than ``days`` days before
    ``as_of``: last gift date, days since, gift count and lifetime total.
    Donors with no dated gift are left out."""
    per_donor = t.donation.groupBy("donor_id").agg(
        F.max("donation_date").alias("last_gift_date"), F.count(F.lit(1)).alias("gifts"),
        F.sum("amount").alias("lifetime_total"))
    day = F.lit(as_of).cast("timestamp_ntz")
    since = F.datediff(F.to_date(day), F.to_date("last_gift_date"))
    out = (per_donor.where(F.col("last_gift_date").isNotNull())
           .withColumn("days_since_last_gift", since)
           .where(F.col("days_since_last_gift") > days)
           .join(t.donor.select("donor_id", "name", "donor_type"), "donor_id"))
    return shape(out, "donor_id bigint, name string, donor_type string, last_gift_date timestamp_ntz, "
                      "days_since_last_gift int, gifts bigint, lifetime_total decimal(25,2)").orderBy(
        F.col("lifetime_total").desc_nulls_last(), "donor_id")


def donor_gift_cohorts(t: Tables) -> DataFrame:
    """Donors grouped by the calendar year of their first dated gift (the
    cohort), and for each year since, how many of the cohort gave in it and
    what share of the cohort that is. Gifts with no donor or no date are left
    out; a donor counts once per year however often they gave.

    One shuffle on donor_id builds each donor's set of giving years (a few
    values per donor, folded map-side, so a donor who gives very often costs
    no more than one who gives once); the cohort grid is then tiny.
    """
    years = (t.donation.where(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
             .groupBy("donor_id").agg(F.collect_set(F.year("donation_date")).alias("_years")))
    pairs = years.select(F.array_min("_years").alias("cohort_year"), F.explode("_years").alias("gift_year"))
    grid = pairs.groupBy("cohort_year", "gift_year").agg(F.count(F.lit(1)).alias("active_donors"))
    # The grid holds at most (calendar years)^2 rows, so a window over it is cheap.
    first_year = F.max(F.when(F.col("gift_year") == F.col("cohort_year"), F.col("active_donors")))
    out = (grid.withColumn("cohort_donors", first_year.over(Window.partitionBy("cohort_year")))
           .withColumn("years_since", F.col("gift_year") - F.col("cohort_year"))
           .withColumn("retention_pct", pct("active_donors", "cohort_donors")))
    return shape(out, "cohort_year int, gift_year int, years_since int, cohort_donors bigint, "
                      "active_donors bigint, retention_pct decimal(5,2)").orderBy("cohort_year", "gift_year")


def donor_year_statements(t: Tables) -> DataFrame:
    """Giving statements to send at the end of a year: contact details, number and total of the
    donor's gifts, and the list of them by date and id.

    A gift has a date and an amount, whatever its status. A gift to an unknown project has no
    project name. Every donor and year with a gift has one row, as long as its list.
    """
    gifts = (t.donation.where(F.col("donation_date").isNotNull() & F.col("amount").isNotNull())
             .select("donor_id", "project_id", "donation_id", "donation_date", "amount")
             .join(t.projects.select("project_id", F.col("name").alias("project_name")), "project_id", "left"))
    listed = gifts.groupBy("donor_id", F.year("donation_date").alias("year")).agg(
        F.count(F.lit(1)).alias("gift_count"), F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
        F.array_sort(F.collect_list(F.struct("donation_date", "donation_id", "project_name", "amount"))).alias("_gifts"))
    gift = F.transform("_gifts", lambda g: F.struct(*[g[c].alias(c) for c in ("donation_id", "donation_date", "project_name", "amount")]))
    return t.donor.select("donor_id", "name", "email", "address").join(listed, "donor_id").select(
        "donor_id", "year", "name", "email", "address", "gift_count", "total_amount", gift.alias("gifts"))


def forecast_monthly_gifts(t: Tables, tested_year: int) -> DataFrame:
    """Gifts and money expected in every month of ``tested_year`` and the year after, with the
    gifts that came in ``tested_year``.

    A year's forecast only learns from gifts dated before that year. Its number of gifts is the
    average of the earlier years, each weighing half as much as the next one, so it follows
    the latest level. The months share it as they did over all earlier years. Money is the
    number of gifts times the average earlier gift. Gifts are counted by month first; what
    follows handles one row a month.
    """
    dated = t.donation.where(F.col("donation_date").isNotNull())
    monthly = dated.groupBy(F.year("donation_date").alias("y"), F.month("donation_date").alias("m")).agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("amount").alias("money"), F.count("amount").alias("amounts"))
    target = F.explode(F.array(F.lit(tested_year), F.lit(tested_year + 1)))
    earlier = monthly.select("*", target.alias("year")).where(F.col("y") < F.col("year"))

    # Halves and whole numbers: these sums are exact, so the order of the rows never shows.
    weight = F.pow(F.lit(0.5), F.col("year") - 1 - F.col("y"))
    years = earlier.groupBy("year").agg(
        F.sum(weight * F.col("gifts")).alias("weighted"), F.min("y").alias("first"), F.sum("gifts").alias("all_gifts"),
        (F.sum("money").cast("double") / F.nullif(F.sum("amounts"), F.lit(0))).alias("average"))
    level = F.col("weighted") / (2 - F.pow(F.lit(2.0), F.col("first") - F.col("year") + 1))
    shares = earlier.groupBy("year", F.col("m").alias("month_number")).agg(F.sum("gifts").alias("month_gifts"))
    actual = monthly.where(F.col("y") == tested_year).select(F.col("y").alias("year"), F.col("m").alias("month_number"), F.col("gifts").alias("came"))

    place = F.col("id")
    months = t.spark.range(24).select((F.lit(tested_year) + F.floor(place / 12)).cast("int").alias("year"), (place % 12 + 1).cast("int").alias("month_number"))
    expected = F.coalesce(level * F.col("month_gifts") / F.col("all_gifts"), F.lit(0.0))
    out = (months.join(years, "year", "left").join(shares, ["year", "month_number"], "left").join(actual, ["year", "month_number"], "left")
           .select(F.format_string("%04d-%02d", "year", "month_number").alias("month"), expected.alias("expected_gifts"),
                   (expected * F.col("average")).alias("expected_amount"),
                   F.when(F.col("year") == tested_year, F.coalesce("came", F.lit(0))).alias("actual_gifts")))
    return shape(out, "month string, expected_gifts double, expected_amount double, actual_gifts bigint").orderBy("month")


def same_donors(records: DataFrame) -> DataFrame:
    """``donor_id, kept_donor_id`` for every donor record: records with the same email in any case,
    or the same phone, are one donor, over any number of steps. The smallest id is kept.

    Every record is linked to the smallest id with its email and with its phone, not to all
    others, so a contact that very many records share gives one link for each.
    """
    contacts = records.select("donor_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.lower("email").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("value")))).alias("c")).select("donor_id", "c.*").where(F.col("value").isNotNull())
    first = contacts.groupBy("kind", "value").agg(F.min("donor_id").alias("first"))
    links = contacts.join(first, ["kind", "value"]).select(F.col("donor_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("donor_id"), F.col("component").alias("kept_donor_id"))
    return (records.select("donor_id").distinct().join(groups, "donor_id", "left")
            .select("donor_id", F.coalesce("kept_donor_id", "donor_id").alias("kept_donor_id")))
