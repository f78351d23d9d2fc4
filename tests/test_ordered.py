"""Range-bucketed running totals and ranks equal plain single-partition windows."""

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from almoner.operators import ordered

values = st.one_of(st.none(), st.decimals(min_value=-20, max_value=20, places=1, allow_nan=False))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), values), min_size=1, max_size=60),
       buckets=st.integers(1, 7))
def test_ranks_equal_windows(spark, rows, buckets):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id bigint, g string, v decimal(5,1)")
    got = ordered.rank_desc(df, "v", "r", partition_by=["g"], buckets=buckets)
    got = ordered.rank_desc(got, "v", "dr", partition_by=["g"], dense=True, buckets=buckets)
    got = ordered.rank_asc(got, "v", "ar", partition_by=["g"], buckets=buckets)
    w = Window.partitionBy("g")
    want = (df.withColumn("r", F.rank().over(w.orderBy(F.col("v").desc_nulls_first())))
            .withColumn("dr", F.dense_rank().over(w.orderBy(F.col("v").desc_nulls_first())))
            .withColumn("ar", F.rank().over(w.orderBy(F.col("v").asc_nulls_last()))))
    cols = ["id", "r", "dr", "ar"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from([1, 2]), values), min_size=1, max_size=60),
       buckets=st.integers(1, 7), inclusive=st.booleans(), how=st.sampled_from(["sum", "max"]))
def test_running_equals_window(spark, rows, buckets, inclusive, how):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "seq bigint, g bigint, v decimal(5,1)")
    got = ordered.running(df, "v", [F.col("seq").asc()], "out", partition_by=["g"], inclusive=inclusive, how=how,
                          buckets=buckets)
    frame = Window.partitionBy("g").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    agg = F.sum if how == "sum" else F.max
    want = df.withColumn("out", agg("v").over(frame))
    if how == "sum":
        want = want.withColumn("out", F.coalesce("out", F.lit(D(0))))
    got_rows = {r["seq"]: r["out"] for r in got.collect()}
    want_rows = {r["seq"]: r["out"] for r in want.collect()}
    assert got_rows == want_rows


def test_totals_hold_beyond_the_range_sample(spark):
    """Spark samples range bounds; with many rows and wide ones the sample decides them."""
    df = spark.range(60_000).select(
        F.xxhash64("id").alias("seq"), F.pmod("id", F.lit(3)).alias("g"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(90)).alias("v"),
        F.repeat(F.lit("x"), 50).alias("note"))
    before = Window.partitionBy("g").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    ranked = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())
    want = df.select("seq", F.sum("v").over(before).alias("s"), F.max("v").over(before).alias("m"), F.rank().over(ranked).alias("r"))
    want = {r["seq"]: (r["s"], r["m"], r["r"]) for r in want.collect()}
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for n, flag in ((8, "true"), (16, "false"), (32, "true")):
            spark.conf.set("spark.sql.exchange.reuse", flag)
            got = ordered.running(df, "v", [F.col("seq").asc()], "s", partition_by=["g"], buckets=n)
            got = ordered.running(got, "v", [F.col("seq").asc()], "m", partition_by=["g"], how="max", buckets=n)
            got = ordered.rank_desc(got, "v", "r", partition_by=["g"], buckets=n)
            assert {r["seq"]: (r["s"], r["m"], r["r"]) for r in got.collect()} == want
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
