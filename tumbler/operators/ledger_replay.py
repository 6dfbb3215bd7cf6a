"""Replays store-credit ledgers, however long one customer's history is.

A spend takes prepaid credit first, then bonus, and the rest becomes debt, so each row depends
on the balances before it.  One task per customer would still be too slow for an account
that holds much of the ledger.  The ledger is therefore cut by (customer, time, seq) into
stretches of similar size, and a customer may span many of them:

* Prepaid and bonus together change by plain sums, so their total at the start of each
  stretch is a running sum over stretches.
* Given that total, the bonus ``b`` after a spend ``a`` is ``max(min(b, c), b - a)`` with
  ``c = max(0, total - a)``: bonus up to ``c`` isn't touched, and what lies in the next ``a``
  is lost.  A whole stretch thus keeps some intervals of the bonus it starts with, loses the
  others, and adds an amount of its own.  Stretches find these intervals in parallel.
* Applying them in order gives the bonus at the start of every stretch.
* All stretches are then folded in parallel from their starting balances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbler.session import shared_dir

# Movement types, as stored.
PAYMENT_RECEIVED = "PAYMENT_RECEIVED"
BONUS_ADDED = "BONUS_ADDED"
CORRECTION_CREDIT = "BALANCE_CORRECTION_CREDIT"
SALE = "SALE"
DISCOUNT_APPLIED = "DISCOUNT_APPLIED"
CORRECTION_DEBIT = "BALANCE_CORRECTION_DEBIT"
CREDIT_TYPES = (PAYMENT_RECEIVED, BONUS_ADDED, CORRECTION_CREDIT)
DEBIT_TYPES = (SALE, DISCOUNT_APPLIED, CORRECTION_DEBIT)


def signed_amount(amount: str = "amount", unknown_is_debit: bool = False):
    t = F.col("transaction_type")
    credit = t.isin(*CREDIT_TYPES)
    if unknown_is_debit:
        return F.when(credit, F.col(amount)).otherwise(-F.col(amount))
    return (F.when(credit, F.col(amount)).when(t.isin(*DEBIT_TYPES), -F.col(amount))
            .otherwise(F.lit(0)))


_FOLD_SCHEMA = ("transaction_id long, customer_id long, ts timestamp_ntz, "
                "transaction_type string, amount long, seq long, from_payment long, "
                "from_bonus long, payment_delta long, bonus_delta long, "
                "payment_balance long, bonus_balance long")


def make_movement():
    """Build the rule of one ledger row: from its type, its amount and the balances before it to what it
    takes from prepaid credit and from bonus and how it changes either.  Built inside a factory so the
    function ships to workers by value."""

    # Movement codes -> 1 prepaid credit, 2 prepaid debit, 3 bonus, 4 spend; others 0.
    effects = {"PAYMENT_RECEIVED": 1, "BALANCE_CORRECTION_CREDIT": 1,
               "BALANCE_CORRECTION_DEBIT": 2, "BONUS_ADDED": 3, "SALE": 4,
               "DISCOUNT_APPLIED": 4}

    def movement(kind, amount, payment, bonus):
        effect = effects.get(kind, 0)
        if effect == 4:
            from_payment = min(amount, max(payment, 0))
            from_bonus = min(amount - from_payment, max(bonus, 0))
            return from_payment, from_bonus, from_bonus - amount, -from_bonus
        if effect == 1:
            return 0, 0, amount, 0
        if effect == 2:
            return 0, 0, -amount, 0
        return 0, 0, 0, amount if effect == 3 else 0

    return movement


def make_ledger_fold():
    """Build the per-partition fold.  Built inside a factory so the function ships to
    workers by value; it needs only pandas and numpy there.

    Input batches are sorted by (customer, ts, seq) and may carry ``start_payment`` and
    ``start_bonus``: the state a customer resumes from (0 when absent)."""

    import pandas as pd

    movement = make_movement()

    def fold(batches):
        current, p, b = None, 0, 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            cust = pdf["customer_id"].tolist()
            kinds = pdf["transaction_type"].tolist()
            amt = pdf["amount"].tolist()
            start_p = pdf["start_payment"].tolist() if "start_payment" in pdf else None
            start_b = pdf["start_bonus"].tolist() if "start_bonus" in pdf else None
            from_p, from_b, delta_p, delta_b, bal_p, bal_b = ([0] * n for _ in range(6))
            for i in range(n):
                c = cust[i]
                if c != current:
                    current = c
                    p = start_p[i] if start_p is not None else 0
                    b = start_b[i] if start_b is not None else 0
                from_p[i], from_b[i], delta_p[i], delta_b[i] = movement(kinds[i], amt[i], p, b)
                p += delta_p[i]
                b += delta_b[i]
                bal_p[i], bal_b[i] = p, b
            res = pdf[["transaction_id", "customer_id", "ts", "transaction_type", "amount",
                       "seq"]].copy()
            for name, values in (("from_payment", from_p), ("from_bonus", from_b),
                                 ("payment_delta", delta_p), ("bonus_delta", delta_b),
                                 ("payment_balance", bal_p), ("bonus_balance", bal_b)):
                res[name] = pd.array(values, dtype="int64")
            yield res

    return fold


def make_stretch_effects():
    """Build the pass that sums up what each stretch does to the bonus a customer brings.

    One row has ``base``, the bonus left if none is brought; further rows have the intervals
    (``low``, ``high``) of the brought bonus that are still there at the end.  They are held in memory
    for one customer: at most one more per spend, few in practice, since spending closes them."""

    import pandas as pd

    def without(kept, skip, take):
        """``kept`` intervals less ``take`` cents after the first ``skip``."""
        left = []
        for low, high in kept:
            head = min(high - low, skip)
            lost = min(high - low - head, take)
            skip, take = skip - head, take - lost
            if head:
                left.append((low, low + head))
            if low + head + lost < high:
                left.append((low + head + lost, high))
        return left

    def summary(key, base, kept):
        rows = [(*key, base, 0, 0), *((*key, 0, low, high) for low, high in kept)]
        return pd.DataFrame(rows, columns=["customer_id", "stretch", "total", "first_bonus",
                                           "base", "low", "high"])

    def effects(batches):
        key, total, base, kept = None, 0, 0, []
        for pdf in batches:
            columns = [pdf[c].tolist() for c in ("customer_id", "stretch", "total", "first_bonus",
                                                 "most_bonus", "change", "bonus", "spent")]
            for customer, stretch, before, first, most, change, bonus, spent in zip(*columns):
                if key is None or customer != key[0]:
                    if key is not None:
                        yield summary(key, base, kept)
                    key, total, base = (customer, stretch, before, first), before, 0
                    kept = [(0, most)] if most > 0 else []
                if spent:
                    safe = max(0, total - spent)
                    if kept and safe + spent > base:
                        kept = without(kept, max(0, safe - base), safe + spent - max(base, safe))
                    base = max(min(base, safe), base - spent)
                total += change
                base += bonus
        if key is not None:
            yield summary(key, base, kept)

    return effects


def make_stretch_chain():
    """Build the pass that applies the effects of a customer's stretches in order."""

    import pandas as pd

    def chain(batches):
        customer = stretch = None
        brought = after = 0
        for pdf in batches:
            starts = []
            columns = [pdf[c].tolist() for c in ("customer_id", "stretch", "total", "first_bonus",
                                                 "base", "low", "high")]
            for owner, part, total, first, base, low, high in zip(*columns):
                if owner != customer:
                    customer, stretch, after = owner, None, first
                if part != stretch:
                    stretch, brought, after = part, after, 0
                    starts.append((owner, part, total - brought, brought))
                after += base + max(0, min(brought, high) - low)
            yield pd.DataFrame(starts, columns=["customer_id", "stretch", "payment", "bonus"])

    return chain


def _stretch_starts(cut: DataFrame) -> DataFrame:
    """``payment`` and ``bonus`` at the start of the stretches of customers that span several."""
    kind = F.col("transaction_type")
    moves = cut.select(
        "customer_id", "stretch", "start_payment", "start_bonus", signed_amount().alias("change"),
        F.when(kind == BONUS_ADDED, F.col("amount")).otherwise(0).alias("bonus"),
        F.when(kind.isin(SALE, DISCOUNT_APPLIED), F.col("amount")).otherwise(0).alias("spent"))
    customer = Window.partitionBy("customer_id")
    before = customer.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = (moves.groupBy("customer_id", "stretch")
            .agg(F.sum("change").alias("change"), F.sum("bonus").alias("bonus"),
                 F.min("start_payment").alias("p"), F.min("start_bonus").alias("b"))
            .select("customer_id", "stretch", F.col("b").alias("first_bonus"),
                    (F.col("p") + F.col("b") + F.coalesce(F.sum("change").over(before), F.lit(0)))
                    .alias("total"),
                    (F.col("b") + F.coalesce(F.sum("bonus").over(before), F.lit(0)))
                    .alias("most_bonus"),
                    F.count(F.lit(1)).over(customer).alias("stretches"))
            .where("stretches > 1").drop("stretches"))
    # Only the first and the last customer of a stretch can span several: two rows a stretch.
    effects = (moves.drop("start_payment", "start_bonus")
               .join(F.broadcast(sums), ["customer_id", "stretch"])
               .mapInPandas(make_stretch_effects(), "customer_id long, stretch int, total long, "
                            "first_bonus long, base long, low long, high long"))
    return (effects.repartition("customer_id").sortWithinPartitions("customer_id", "stretch")
            .mapInPandas(make_stretch_chain(),
                         "customer_id long, stretch int, payment long, bonus long"))


def replay_ledger(rows: DataFrame, n_stretches: int | None = None) -> DataFrame:
    """Fold rows (``transaction_id, customer_id, ts, transaction_type, amount, seq``
    and optionally ``start_payment, start_bonus``) per customer in (ts, seq) order.
    Rows must have a non-NULL ``ts``.  Keeps ``seq`` for later ordering.

    The rows are checkpointed once when this is called, so that every pass sees the same
    stretches (their bounds are sampled) and a lost executor doesn't move them."""
    spark = rows.sparkSession
    shared_dir(spark)
    n = n_stretches or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name in ("start_payment", "start_bonus"):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(0).cast("long"))
    order = ["customer_id", "ts", "seq"]
    cut = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
           .withColumn("stretch", F.spark_partition_id()).checkpoint())
    starts = F.broadcast(_stretch_starts(cut))  # at most two rows a stretch
    return (cut.join(starts, ["customer_id", "stretch"], "left")
            .withColumn("start_payment", F.coalesce("payment", "start_payment"))
            .withColumn("start_bonus", F.coalesce("bonus", "start_bonus"))
            .drop("stretch", "payment", "bonus")
            .mapInPandas(make_ledger_fold(), _FOLD_SCHEMA))
