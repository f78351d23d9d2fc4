"""Generic loads, integrity flags and edits on hand-built rows."""

import datetime as dt

from almoner.operators.browse import browse
from almoner.schema import SPECS
from tests.fixture import hand_tables


def test_browse(spark):
    t = hand_tables(spark)
    got = browse(t, "donation", equals={"payment_method": ["CARD"]},
                       between={"donation_date": ("2024-01-01", "2025-01-01")}, order_by=["amount"])
    assert [r["donation_id"] for r in got.collect()] == [1, 3]
    got = browse(t, "volunteer", equals={"skills": "Medical"}, contains={"last_name": "NE"})
    assert [r["volunteer_id"] for r in got.collect()] == [1]
    got = browse(t, "expenses", equals={"project_id": 1}, between={"expense_date": (None, "2024-02-01")})
    assert [r["expense_id"] for r in got.collect()] == [1]
