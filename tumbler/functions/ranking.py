"""Distributed ranking: row numbers and running sums in a total order, optionally
restarting per group, without funnelling a group -- or the whole table -- into one task.

A window ``ORDER BY`` without ``PARTITION BY`` runs in a single partition, and a window
partitioned by a hot key (a walk-in account holding a third of all rows) runs that key
in one task.  Instead the rows are range-partitioned on the full sort key into buckets
of similar size; each bucket numbers and sums its own rows; and a bucket adds the
counts and sums of the same group in earlier buckets.  Groups are contiguous in the
sort order, so only the group straddling a bucket's lower boundary needs an offset:
the offset table has at most one row per bucket and is broadcast with that bound.

Range bounds are sampled when the exchange runs, so two evaluations of the same
range partitioning may cut the buckets differently.  The per-bucket rows are therefore
checkpointed once (a reliable checkpoint in the session's shared folder) and both the
rows and the bucket totals read that one copy.  The checkpoint also cuts the lineage,
so a lost executor never re-samples bounds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbler.session import buckets as default_buckets, shared_dir


#: ``monotonically_increasing_id`` puts the partition index above the lower 33 bits.
_ID_BITS = 33
_ID_MASK = (1 << _ID_BITS) - 1


def rank_rows(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (),
              running: Mapping[str, Column] | None = None, position: str = "position",
              n_buckets: int | None = None) -> DataFrame:
    """Add ``position`` (1, 2, ... per group in ``order_by`` order) and, for each
    ``name -> value`` in ``running``, the running sum of ``value`` up to and including
    the row.

    ``order_by`` must be a total order (end it with a key) for positions to be
    deterministic.  ``partition_by`` columns restart the numbering; NULL is a group.
    """
    running = dict(running or {})
    n = n_buckets or default_buckets(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    values = [f"__v{i}" for i in range(len(running))]
    sums = [f"__s{i}" for i in range(len(running))]

    base = df
    for v, expr in zip(values, running.values()):
        base = base.withColumn(v, expr)
    group = ["__b", *partition_by]
    shared_dir(df.sparkSession)

    if not partition_by and not running:
        # Positions only, one global order: sort each range partition and number its
        # rows in that order; the id carries the partition (bucket) in its upper bits.
        numbered = (base.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                    .withColumn("__id", F.monotonically_increasing_id())
                    .checkpoint(eager=True))
        local = (numbered.withColumn("__b", F.shiftright("__id", _ID_BITS).cast("int"))
                 .withColumn("__p", (F.col("__id").bitwiseAND(_ID_MASK) + 1))
                 .drop("__id"))
    else:
        parted = base.repartitionByRange(n, *keys).withColumn("__b", F.spark_partition_id())
        w = Window.partitionBy(*group).orderBy(*keys)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = parted.withColumn("__p", F.row_number().over(w))
        for v, s in zip(values, sums):
            local = local.withColumn(s, F.sum(v).over(upto))
        local = local.checkpoint(eager=True)

    totals = local.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"),
                                        *[F.sum(v).alias(f"__t{v}") for v in values])
    before = Window.partitionBy(*partition_by).orderBy("__b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (totals
               .select(*group,
                       F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__on"),
                       *[F.coalesce(F.sum(f"__t{v}").over(before), F.lit(0)).alias(f"__o{v}")
                         for v in values])
               .where(F.col("__on") > 0))
    # At most one group per bucket continues from an earlier bucket.
    offsets = offsets.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(group)],
                             "__on", *[f"__o{v}" for v in values])
    cond = [local[c].eqNullSafe(offsets[f"__k{i}"]) for i, c in enumerate(group)]
    joined = local.join(F.broadcast(offsets), cond, "left")

    out = joined.withColumn(position, (F.col("__p") + F.coalesce("__on", F.lit(0))).cast("long"))
    for name, v, s in zip(running, values, sums):
        out = out.withColumn(name, F.col(s) + F.coalesce(F.col(f"__o{v}"), F.lit(0)))
    drop = ["__b", "__p", "__on", *values, *sums, *[f"__o{v}" for v in values],
            *[f"__k{i}" for i in range(len(group))]]
    return out.drop(*drop)


def quintile(position: Column, count: Column) -> Column:
    """Group 1..5 of the row at 1-based ``position`` among ``count`` rows split into five
    consecutive groups, the first ``count mod 5`` groups one row larger."""
    i = position - 1
    q = F.floor(count / 5).cast("long")
    r = (count % 5).cast("long")
    big = r * (q + 1)
    return F.when(i < big, F.floor(i / (q + 1)) + 1).otherwise(
        r + F.floor((i - big) / F.when(q > 0, q)) + 1).cast("int")
