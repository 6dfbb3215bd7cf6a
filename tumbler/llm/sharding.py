"""Shards of nearly equal size by sampled splitters.

Records are ordered by the hash of their text, so equal texts lie together.  Keys are sampled
with a chance in proportion to their record's size, and their quantiles cut the order into
ranges of similar weight.  A range that is still overfull, because one text is repeated very
often, is subdivided by record id.  Every range is small enough for one task; with the
weights of the ranges before it, each record knows its place in the whole order, and the
order is cut into shards of equal weight.  The splitters only deal out the work, so the result
doesn't depend on the sample beyond the order inside a subdivided range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbler.llm.common import packed, saved, table, unpacked

#: Sampled keys per range; their number bounds what the driver sees.
SAMPLES = 16


def _range_of(splitters: np.ndarray):
    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy("int64"), side="right"),
                         dtype="int32")

    return find


def _splitters(keys: DataFrame, total: int, n_ranges: int) -> np.ndarray:
    """Quantiles of a size-weighted sample of ``keys``; the sample depends on the rows alone."""
    chance = F.col("size") * (SAMPLES * n_ranges / max(total, 1))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "key", "id"), F.lit(1 << 32)) / (1 << 32)
    sample = np.sort(keys.where(draw < chance).select("key").toPandas()["key"].to_numpy("int64"))
    places = np.arange(1, n_ranges) * len(sample) // n_ranges
    return np.unique(sample[places]) if len(sample) else sample


def shard_records(records: DataFrame, n_shards: int, text: str = "text", id: str = "doc_id",
                  range_bytes: int = 256 << 20) -> DataFrame:
    """The rows of ``records`` with ``size``, ``shard`` (0 to ``n_shards`` - 1) and ``slot``.

    A record weighs its text's UTF-8 bytes plus 8 (a null text: 8).  Shards differ in weight by
    no more than about one record.  Slots count from 0 in each shard without gaps.  Repeated
    rows each get a slot of their own.  If there are fewer records than shards, some shards
    stay empty.  Input columns with the names of results are replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
    order = {"key": F.xxhash64(F.col(text)), "id": F.col(id), "size": size}
    keys = saved(records.select(*[value.alias(name) for name, value in order.items()]), "keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    n_ranges = max(4 * n_shards, -(-total // range_bytes))
    find_range = _range_of(_splitters(keys, total, n_ranges))

    usual = max(total // n_ranges, 1)
    weights = saved(keys.groupBy(find_range("key").alias("range")).agg(F.sum("size").alias("size"))
                    .select(F.col("range").alias("in_range"),
                            F.when(F.col("size") > 2 * usual, F.ceil(F.col("size") / usual))
                            .otherwise(1).alias("parts")), "ranges")

    def dealt(rows: DataFrame) -> DataFrame:
        ranged = rows.withColumn("range", find_range("key"))
        return ranged.join(weights, ranged.range == weights.in_range).withColumn(
            "part", F.pmod(F.xxhash64(F.lit("part"), "id", "size"), F.col("parts")))

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(
        dealt(keys).groupBy("range", "part").agg(F.sum("size").alias("bytes"),
                                                 F.count(F.lit(1)).alias("rows"))
        .select(F.col("range").alias("r"), F.col("part").alias("p"),
                F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")), "offsets")

    def placed(rows: DataFrame) -> DataFrame:
        inside = Window.partitionBy("range", "part").orderBy("key", "id", "size")
        upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        numbered = dealt(rows).withColumn("end", F.sum("size").over(upto)).withColumn(
            "number", F.row_number().over(inside))
        # A record belongs to the shard that its middle falls into.
        twice_middle = 2 * (F.col("bytes_before") + F.col("end")) - F.col("size")
        return (numbered.join(offsets, (F.col("range") == F.col("r")) & (F.col("part") == F.col("p")))
                .withColumn("number", F.col("rows_before") + F.col("number") - 1)
                .withColumn("shard", F.floor(twice_middle * (n_shards / (2 * max(total, 1))))
                            .cast("int")))

    first = saved(placed(keys).groupBy(F.col("shard").alias("of")).agg(F.min("number").alias("first")),
                  "firsts")
    rows = placed(packed(records, **order))
    return unpacked(rows.join(first, rows.shard == first.of), size=F.col("size"),
                    shard=F.col("shard"), slot=F.col("number") - F.col("first"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal size."""
    documents = table(spark, folder, "documents")
    shards = shard_records(documents.select("doc_id", "text"), 24)
    return shards.select("doc_id", "size", F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
