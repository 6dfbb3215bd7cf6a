import random

import pandas as pd
from pyspark.sql import functions as F

from tumbler.functions.ranking import quintile, rank_rows
from tumbler.functions.stats import exact_median


def _brute(pdf, group, order_cols, ascending, value):
    pdf = pdf.sort_values(group + order_cols, ascending=[True] * len(group) + ascending,
                          na_position="first", kind="mergesort")
    pdf["pos"] = pdf.groupby(group).cumcount() + 1 if group else range(1, len(pdf) + 1)
    pdf["cum"] = pdf.groupby(group)[value].cumsum() if group else pdf[value].cumsum()
    return pdf


def test_positions_and_running_sums_match_a_sequential_scan(spark):
    rnd = random.Random(7)
    # A hot group holding a third of the rows, ties on the value, and a NULL group.
    rows = [(rnd.choice(["hot"] * 5 + ["a", "b", "c", "d", "e", "f", "g", "h", "i", None]),
             rnd.randint(0, 20), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v long, id long")
    got = rank_rows(df, [F.col("v").desc(), F.col("id").asc()], partition_by=["g"],
                    running={"cum": F.col("v")}, n_buckets=13).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v", "id"])
    pdf["g"] = pdf["g"].fillna("\0")
    want = _brute(pdf, ["g"], ["v", "id"], [False, True], "v")
    got["g"] = got["g"].fillna("\0")
    m = got.merge(want, on="id", suffixes=("", "_w"))
    assert len(m) == len(rows)
    assert (m.position == m.pos).all()
    assert (m.cum == m.cum_w).all()


def test_global_ranking_without_groups(spark):
    rows = [(i % 17, i) for i in range(500)]
    df = spark.createDataFrame(rows, "v long, id long")
    got = rank_rows(df, [F.col("v").asc(), F.col("id").desc()], running={"s": F.col("v")},
                    n_buckets=7).orderBy("position").toPandas()
    want = sorted(rows, key=lambda r: (r[0], -r[1]))
    assert list(got.id) == [r[1] for r in want]
    assert list(got.s) == list(pd.Series([r[0] for r in want]).cumsum())


def test_empty_input_ranks_to_nothing(spark):
    df = spark.createDataFrame([], "v long, id long")
    assert rank_rows(df, [F.col("v").asc()]).count() == 0


def test_quintile_group_sizes(spark):
    for n, sizes in ((7, [2, 2, 1, 1, 1]), (5, [1, 1, 1, 1, 1]), (3, [1, 1, 1]),
                     (12, [3, 3, 2, 2, 2]), (10, [2, 2, 2, 2, 2])):
        df = spark.range(1, n + 1).select(quintile(F.col("id"), F.lit(n)).alias("q"))
        counts = [r["count"] for r in df.groupBy("q").count().orderBy("q").collect()]
        assert counts == sizes, n


def test_exact_median_even_odd_and_repeats(spark):
    rows = [("a", 100), ("a", 200), ("a", 400), ("a", 1000),
            ("b", 5), ("b", 5), ("b", 9),
            ("c", None), ("d", 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": 300.0, "b": 5.0, "d": 7.0}


def test_position_only_global_ranking_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3, 5, 8]), rnd.randint(0, 10**6), i) for i in range(2500)]
    df = spark.createDataFrame(rows, "a long, b long, id long")
    for buckets in (1, 5, 64, 4000):
        got = rank_rows(df, [F.col("a").desc_nulls_last(), F.col("b").asc(), F.col("id").asc()],
                        n_buckets=buckets).select("id", "position").collect()
        order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1], r[2]))
        want = {r[2]: i + 1 for i, r in enumerate(order)}
        assert {r.id: r.position for r in got} == want, buckets
