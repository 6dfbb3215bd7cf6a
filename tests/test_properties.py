"""Property checks with generated inputs: the ledger replay against a plain sequential
fold (across tiny Arrow batches and several partitions), and report-level laws."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tumbler.operators import ledger, sales
from tumbler.operators.ledger_replay import replay_ledger
from tumbler.sources import schemas
from tumbler.sources.tables import load_tables

TYPES = ["PAYMENT_RECEIVED", "BONUS_ADDED", "BALANCE_CORRECTION_CREDIT", "SALE",
         "DISCOUNT_APPLIED", "BALANCE_CORRECTION_DEBIT", "ESTORNO", None]

ledgers = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 40), st.sampled_from(TYPES),
              st.integers(0, 5000)),
    min_size=1, max_size=60)


def sequential(rows):
    """Plain fold over rows sorted by (customer, time, seq)."""
    state, out = {}, {}
    for tid, cust, when, kind, amount, seq in sorted(rows, key=lambda r: (r[1], r[2], r[5])):
        p, b = state.get(cust, (0, 0))
        up = ub = 0
        if kind in ("PAYMENT_RECEIVED", "BALANCE_CORRECTION_CREDIT"):
            p += amount
        elif kind == "BALANCE_CORRECTION_DEBIT":
            p -= amount
        elif kind == "BONUS_ADDED":
            b += amount
        elif kind in ("SALE", "DISCOUNT_APPLIED"):
            up = min(amount, max(p, 0))
            ub = min(amount - up, max(b, 0))
            b -= ub
            p -= amount - ub
        state[cust] = (p, b)
        out[tid] = (up, ub, p, b)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(ledgers)
def test_replay_matches_a_sequential_fold(spark, rows):
    base = dt.datetime(2024, 1, 1)
    table = [(i, c, (base + dt.timedelta(hours=h)).isoformat(), k, a, 1000 - i)
             for i, (c, h, k, a) in enumerate(rows)]
    df = spark.createDataFrame([(t, c, w, k, None, a, s) for t, c, w, k, a, s in table],
                               schemas.LEDGER).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = {r.transaction_id: (r.from_payment, r.from_bonus, r.payment_balance,
                                  r.bonus_balance)
               for r in ledger.allocate_credit(df).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = sequential([(t, c, dt.datetime.fromisoformat(w), k, a, s)
                       for t, c, w, k, a, s in table])
    assert got == want
    for up, ub, p, b in got.values():
        assert b >= 0 and up >= 0 and ub >= 0


def test_one_customer_cut_into_many_stretches(spark):
    """A hot account's history spans all stretches; others begin and end between them."""
    draw = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    for debit_heavy in (False, True):
        kinds = TYPES + ["BONUS_ADDED", "SALE"] * (1 if debit_heavy else 4)
        rows = [(i, 2 if draw.random() < 0.8 else draw.randint(1, 4), draw.randint(0, 900),
                 draw.choice(kinds), draw.randint(0, 900 if debit_heavy else 300), i)
                for i in range(3000)]
        df = spark.createDataFrame(
            [(t, c, start + dt.timedelta(hours=h), k, a, s) for t, c, h, k, a, s in rows],
            "transaction_id long, customer_id long, ts timestamp_ntz, transaction_type string, "
            "amount long, seq long")
        out = replay_ledger(df, n_stretches=24).withColumn("task", F.spark_partition_id()).collect()
        assert len({r.task for r in out if r.customer_id == 2}) > 12
        got = {r.transaction_id: (r.from_payment, r.from_bonus, r.payment_balance, r.bonus_balance)
               for r in out}
        assert len(out) == len(rows) and got == sequential(rows)


def test_prepaid_plus_bonus_equals_the_balance_of_replayed_rows(spark, sf001):
    t = load_tables(spark, sf001)
    alloc = ledger.allocate_credit_with_seq(t.ledger)
    final = (alloc.groupBy("customer_id")
             .agg(F.max_by(F.col("payment_balance") + F.col("bonus_balance"),
                           F.struct("ts", "seq")).alias("total")))
    replayed = t.ledger.where(ledger.ledger_time("timestamp").isNotNull())
    balances = ledger.ledger_totals(replayed).select("customer_id", "balance")
    assert final.join(balances, "customer_id").where(F.col("total") != F.col("balance")).count() == 0


def test_new_plus_returning_equals_distinct_customers(spark, sf001):
    o = load_tables(spark, sf001).orders
    for grain in ("week", "trimester"):
        joined = sales.period_summary(o, grain).join(sales.new_vs_returning(o, grain), "period")
        assert joined.where(F.col("new_customer_count") + F.col("returning_customer_count")
                            != F.col("distinct_customer_count")).count() == 0
