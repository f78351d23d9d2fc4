"""Exact arithmetic, labels and output shaping as built-in Column expressions.

Money is decimal end to end. Ratios are computed as decimal quotients with at
least 16 fractional digits and then rounded half away from zero (Spark's
``round`` on decimals), so the second decimal place is the one exact
arithmetic gives. Nothing here runs Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.schema import struct


def dec(value: str | int) -> Column:
    """Exact decimal literal (a Python float would turn the expression into double)."""
    return F.lit(Decimal(str(value)))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_round(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL.

    The quotient is taken apart into whole units of the last place and an exact
    remainder, so the rounding is right for operands of any size, up to 10^30
    for the numerator at two places.
    """
    n, d = col(num), col(den)
    top = (F.abs(n).cast("decimal(36,2)") * F.lit(10**scale).cast("decimal(5,0)")).cast("decimal(38,2)")
    bottom = F.when(d != 0, F.abs(d).cast("decimal(38,2)"))
    rest = top % bottom
    whole = ((top - rest) / bottom).cast("decimal(32,0)") + F.when(rest >= bottom - rest, 1).otherwise(0)
    value = (whole.cast(f"decimal({32 + scale},{scale})") * dec(Decimal(1).scaleb(-scale))).cast(f"decimal(32,{scale})")
    return F.when((n < 0) != (d < 0), -value).otherwise(value)


def pct(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """100 x num / den, rounded half away from zero; NULL when den is 0 or NULL."""
    return div_round(col(num) * 100, den, scale)


def ratio_above(num: str | Column, den: str | Column, bound: str) -> Column:
    """Exact test ``num / den > bound`` without dividing; NULL when den is 0 or NULL."""
    n, d = col(num), col(den)
    b = dec(bound)
    return F.when(d > 0, n > b * d).when(d < 0, n < b * d)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name joined by one space, as stored."""
    return F.concat_ws(" ", F.col(first), F.col(last))


def balance_status(net: str | Column, loss_label: str = "DEFICIT") -> Column:
    n = col(net)
    return F.when(n > 0, "PROFITABLE").when(n < 0, loss_label).otherwise("BREAK-EVEN")


def risk_level(spent: str | Column, donated: str | Column) -> Column:
    """Four-level label on the exact spending-to-donations ratio; no donations is HEALTHY."""
    return (F.when(ratio_above(spent, donated, "1"), "CRITICAL")
            .when(ratio_above(spent, donated, "0.8"), "AT RISK")
            .when(ratio_above(spent, donated, "0.6"), "WATCH")
            .otherwise("HEALTHY"))


def volunteer_level(hours: str | Column) -> Column:
    """Experience level from total hours; bounds are inclusive."""
    h = col(hours)
    return (F.when(h >= 100, "EXPERT").when(h >= 50, "EXPERIENCED")
            .when(h >= 10, "ACTIVE").otherwise("BEGINNER"))


def donor_category(gifts: str | Column) -> Column:
    g = col(gifts)
    return F.when(g == 1, "ONE-TIME").when(g <= 5, "REGULAR").otherwise("LOYAL")


def donor_tier(total: str | Column) -> Column:
    """Value tier of a donor's total; a NULL total is BRONZE."""
    t = col(total)
    return (F.when(t >= 5_000_000, "PLATINUM").when(t >= 1_000_000, "GOLD")
            .when(t >= 500_000, "SILVER").otherwise("BRONZE"))


def engagement_score(events: str | Column, hours: str | Column, present: str | Column) -> Column:
    """0.3 x distinct events + 0.5 x hours + 0.2 x PRESENT rows, exact, to 2 places."""
    score = (dec("0.3") * col(events).cast("decimal(20,0)")
             + dec("0.5") * col(hours)
             + dec("0.2") * col(present).cast("decimal(20,0)"))
    return F.round(score, 2)


def shape(df: DataFrame, columns: str) -> DataFrame:
    """Select and cast to an output schema given as DDL (``"a bigint, b string"``)."""
    schema = struct(columns)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
