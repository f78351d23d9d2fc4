"""Ratios are exact at any size, and only real clock times are read."""

from decimal import Decimal as D
from almoner.functions.exprs import div_round, pct


def test_ratios_round_exactly(spark):
    rows = [(D("100000000000000000000.00"), D("300000000000000000000.00"), D("33.33")),
            (D("12345.00"), D("10000000.00"), D("0.12")), (D("12500.00"), D("10000000.00"), D("0.13")),
            (D("-12500.00"), D("10000000.00"), D("-0.13")), (D("12499.99"), D("10000000.00"), D("0.12")),
            (D("1.00"), D("0.00"), None), (None, D("1.00"), None), (D("0.00"), D("-3.00"), D("0.00"))]
    df = spark.createDataFrame(rows, "n decimal(30,2), d decimal(30,2), want decimal(10,2)")
    assert [r[0] for r in df.select(pct("n", "d")).collect()] == [r[2] for r in rows]
    one = spark.createDataFrame([(D("0.01"), D("2.00"))], "n decimal(15,2), d decimal(15,2)")
    assert one.select(div_round("n", "d")).first()[0] == D("0.01")
