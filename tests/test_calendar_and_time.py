import datetime as dt

import pytest
from pyspark.sql import functions as F

from tumbler.functions.calendar import GRAINS, canonical_grain, period_key, period_position
from tumbler.functions.dates import filter_range
from tumbler.functions.money import brl, day_first
from tumbler.functions.timestamps import ledger_time


def test_week_labels_follow_monday_weeks(spark):
    days = ["2023-01-01", "2023-01-02", "2024-12-31", "2025-01-01"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(
        period_key(F.to_date("d"), "week").alias("w"))
    assert [r.w for r in df.collect()] == ["2023-W00", "2023-W01", "2024-W53", "2025-W00"]


def test_week_label_equals_strftime_w_over_many_years(spark):
    start = dt.date(1999, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 365 * 12)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", period_key("d", "week").alias("w"), period_position("d", "week").alias("p"))
    for r in df.collect():
        assert r.w == r.d.strftime("%Y-W%W")
        assert r.p == (r.d.isoweekday() % 7)


def test_labels_and_positions_at_every_grain(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 8, 18, 10, 0),)], "t timestamp_ntz")
    got = df.select(*[period_key("t", g).alias(g) for g in GRAINS],
                    *[period_position("t", g).alias(f"p_{g}") for g in GRAINS]).first()
    assert [got[g] for g in GRAINS] == ["2024-08-18", "2024-W33", "2024-08", "2024-B4",
                                        "2024-Q3", "2024-S2", "2024"]
    assert [got[f"p_{g}"] for g in GRAINS] == [None, 0, 18, 2, 2, 2, 8]


def test_quarter_is_trimester_and_unknown_grain_raises():
    assert canonical_grain("quarter") == "trimester"
    assert canonical_grain(None) == "month"
    with pytest.raises(ValueError):
        canonical_grain("fortnight")


def test_null_time_gives_null_label(spark):
    df = spark.createDataFrame([(None,)], "t timestamp_ntz")
    assert df.select(period_key("t", "week").alias("w")).first().w is None


def test_date_range_keeps_whole_days_and_drops_nulls_only_when_bounded(spark):
    rows = [(1, dt.datetime(2024, 3, 31, 23, 59, 30)), (2, dt.datetime(2024, 3, 1, 0, 0)),
            (3, dt.datetime(2024, 2, 29, 23, 59, 59)), (4, None), (5, dt.datetime(2024, 4, 1))]
    df = spark.createDataFrame(rows, "id long, t timestamp_ntz")
    ids = lambda d: sorted(r.id for r in d.collect())
    assert ids(filter_range(df, "t", "2024-03-01", "2024-03-31")) == [1, 2]
    assert ids(filter_range(df, "t", "2024-03-01", None)) == [1, 2, 5]
    assert ids(filter_range(df, "t", None, "2024-02-29")) == [3]
    assert ids(filter_range(df, "t")) == [1, 2, 3, 4, 5]


LEDGER_TEXTS = [
    ("2024-01-03T10:24:04", dt.datetime(2024, 1, 3, 10, 24, 4)),
    ("2024-01-03 10:24:04", dt.datetime(2024, 1, 3, 10, 24, 4)),
    ("2024-01-03 10:24:04.999", dt.datetime(2024, 1, 3, 10, 24, 4)),
    ("2024-01-03T10:24:04.000000", dt.datetime(2024, 1, 3, 10, 24, 4)),
    ("2024-09-18T14:20:30-03:00", dt.datetime(2024, 9, 18, 14, 20, 30)),
    ("2024-09-18T14:20+05:30", dt.datetime(2024, 9, 18, 14, 20)),
    ("2023-08-22T14:44", dt.datetime(2023, 8, 22, 14, 44)),
    ("2023-07-10", dt.datetime(2023, 7, 10)),
    ("2023-07-10-03:00", dt.datetime(2023, 7, 10)),
    ("18/03/2023 12:24", None),
    ("2023/03/18", None),
    ("2023-02-30", None),
    ("2023-01-01T24:00", None),
    ("ontem 07:16", None),
    ("", None),
    (None, None),
    (" 2023-07-10", None),
    ("2023-07-10 ", None),
    ("2023-07-10\n", None),
    ("2024", None),
    ("2024-1-5", None),
]


def test_ledger_time_accepts_only_iso_times(spark):
    df = spark.createDataFrame([(t,) for t, _ in LEDGER_TEXTS], "raw string")
    got = [r.ts for r in df.select(ledger_time("raw").alias("ts")).collect()]
    assert got == [want for _, want in LEDGER_TEXTS]


def test_money_and_day_first_display(spark):
    df = spark.createDataFrame([(123456, dt.datetime(2024, 5, 7)), (-500, None), (0, None),
                                (5, None), (123456789012, None)], "c long, t timestamp_ntz")
    got = [(r.m, r.d) for r in df.select(brl("c").alias("m"), day_first("t").alias("d")).collect()]
    assert got == [("R$ 1.234,56", "07/05/2024"), ("R$ -5,00", "N/A"), ("R$ 0,00", "N/A"),
                   ("R$ 0,05", "N/A"), ("R$ 1.234.567.890,12", "N/A")]
