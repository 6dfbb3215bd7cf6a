"""Exact medians and percentiles that scale: each distinct value is counted per group (partial
aggregation shrinks a hot group to its distinct values), a coarse histogram of those counts says
in which cell the wanted ranks lie, and only the values of that cell are put in order.  No group's
values are ever gathered into a single in-memory buffer, and nothing is written."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(frames: dict[str, DataFrame], group_cols: Sequence[str], value: str,
                  out: str = "median") -> dict[str, DataFrame]:
    """Exact medians of several inputs (same group columns and value column) in one
    pass: the inputs are stacked under a tag and counted together."""
    tagged = None
    for tag, df in frames.items():
        part = df.select(F.lit(tag).alias("__tag"), *group_cols, F.col(value).cast("long")
                         .alias(value))
        tagged = part if tagged is None else tagged.unionByName(part)
    medians = exact_median(tagged, ["__tag", *group_cols], value, out)
    return {tag: medians.where(F.col("__tag") == tag).drop("__tag") for tag in frames}


def exact_median(df: DataFrame, group_cols: Sequence[str], value: str,
                 out: str = "median") -> DataFrame:
    """One row per group with at least one non-NULL ``value``: ``out`` is the exact
    median as a double; with an even count, the mean of the two middle values."""
    return (median_and_p90(df.where(F.col(value).isNotNull()), group_cols, value)
            .select(*group_cols, F.col("median").alias(out)))


def median_and_p90(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Per group: ``n`` rows, the exact ``median`` (as in :func:`exact_median`) and ``p90``,
    the value at ascending rank ceil(0.9 n).  NULL values count as the lowest."""
    # Cell k holds the values from k squared up to the next square: few cells, and few values in each.
    cell = F.signum(value) * F.floor(F.sqrt(F.abs(value)))
    freq = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("__c")).withColumn("__cell", cell.cast("long"))
    group = Window.partitionBy(*group_cols)
    cells = freq.groupBy(*group_cols, "__cell").agg(F.sum("__c").alias("__in")).select(
        *group_cols, "__cell", "__in", F.sum("__in").over(group).alias("n"),
        F.sum("__in").over(group.orderBy(F.col("__cell").asc_nulls_first())).alias("__upto"))
    n = F.col("n")
    low, high, p90 = F.floor((n + 1) / 2), F.floor(n / 2) + 1, F.floor((9 * n + 9) / 10)
    sought = reduce(or_, [(F.col("__upto") - F.col("__in") < rank) & (rank <= F.col("__upto"))
                          for rank in (low, high, p90)])
    keys = [*group_cols, "__cell"]
    cells = cells.where(sought).select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(keys)], "n",
                                       (F.col("__upto") - F.col("__in")).alias("__before"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__k{i}")) for i, c in enumerate(keys)])
    inside = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first())
    counted = freq.join(cells, same).withColumn("__cum", F.col("__before") + F.sum("__c").over(inside))

    def at(rank: Column) -> Column:
        covers = (F.col("__cum") - F.col("__c") < rank) & (rank <= F.col("__cum"))
        return F.max(F.when(covers, F.col(value)))

    return counted.groupBy(*group_cols, "n").agg(((at(low) + at(high)) / 2.0).alias("median"),
                                                 at(p90).alias("p90"))
