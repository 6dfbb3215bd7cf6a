"""Mixes sources to target weights in blocks of fixed length.

The words of a source are one stream, cut into blocks of equal length; the last may be short.  A source
gives as many words as its target says: all of its blocks, again if need be, and then some of them, the
last one in part.  A multinomial draw says how many of its blocks each output shard gets.  A source's
draws are numbered across all shards, and a pseudorandom permutation of its block numbers turns
the n-th draw into a block.  So no block is taken twice before all have been taken once, nothing is
shuffled to choose blocks, and a rerun chooses the same ones.  Finally, blocks and the pieces of
documents in them are joined by number.

Sizes, targets and draws are tables with a row per source, of which there may be any number.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbler.functions.ranking import rank_rows
from tumbler.llm.common import WORD, bound, saved, table, unpacked

#: A word with the white space after it, and before it at the start of the text.
UNIT = r"(?:\A[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
#: Rounds of the permutation, and rows that one row is exploded to at most.
ROUNDS, CHUNK = 24, 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (``source``, ``size`` in words) with the words wanted of each source as ``target``: ``share``
    times all words, dealt by weight, but of no source over ``most`` times its words; what that leaves
    goes to the others by weight.  Sources take the repeating ``weights`` in code-point order, null last."""
    ranked = rank_rows(sizes, [F.col("source").asc_nulls_last()], position="rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    sources = ranked.select("source", "size", weight.alias("weight"))
    limit, unit, n_full = most * F.col("size"), 0.0, -1
    while True:  # sources only ever fill up, so this ends once no more of them do
        full = F.col("weight") * unit > limit
        sums = sources.agg(F.count_if(full).alias("full"), F.sum("size").alias("size"),
                           F.sum(F.when(full, limit).otherwise(0.0)).alias("held"),
                           F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if sums.full == n_full or not sums.weight:
            break
        n_full, unit = sums.full, (share * sums.size - sums.held) / sums.weight
    return sources.select("source", "size", F.least(limit.cast("double"), F.col("weight") * unit).alias("target"))


def dealt_draws(n_shards: int, seed: int):
    """A column function of (number of draws, key of the source): the shards that get some, each with its
    ``first`` draw and their ``count``."""
    @F.pandas_udf("array<struct<shard:int,first:bigint,count:bigint>>")
    def deal(n_draws: pd.Series, keys: pd.Series) -> pd.Series:
        def one(n: int, key: int) -> list[dict]:
            counts = np.random.default_rng([seed, key % 2**64]).multinomial(n, [1 / n_shards] * n_shards)
            first = np.cumsum(counts) - counts
            return [{"shard": int(s), "first": int(first[s]), "count": int(counts[s])}
                    for s in np.flatnonzero(counts)]
        return pd.Series([one(n, key) for n, key in zip(n_draws, keys)], dtype=object)

    return deal


def _mixed_bits(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where the permutation of 0 .. ``size`` - 1 named by ``key`` puts ``index``: in each round,
    numbers are paired by a mirror and a hash bit says whether a pair swaps places."""
    x, n, key = (np.asarray(a).astype(np.uint64) for a in (index, size, key))
    for number in range(ROUNDS):
        of_round = _mixed_bits(key + np.uint64(number * 0x9E3779B97F4A7C15 % 2**64))
        mirror = (of_round % n + n - x) % n
        swap = _mixed_bits(of_round ^ np.maximum(x, mirror)) & np.uint64(1)
        x = np.where(swap == 1, mirror, x)
    return x.astype(np.int64)


@F.pandas_udf(T.LongType())
def _block_of(draw: pd.Series, n_blocks: pd.Series, key: pd.Series) -> pd.Series:
    n = n_blocks.to_numpy("int64")
    turn, place = np.divmod(draw.to_numpy("int64"), n)
    last = place == n - 1  # the block that may be short ends every turn
    mixed = permuted(np.where(last, 0, place), np.maximum(n - 1, 1), key.to_numpy("int64") + turn)
    return pd.Series(np.where(last, place, mixed))


def _pieces(text: Column, start: Column, block_words: int) -> Column:
    """The text cut where blocks of its source's word stream begin; ``start`` is its first word's
    number in the stream."""
    def cut(units: Column) -> Column:
        last = start + F.size(units) - 1
        blocks = F.sequence(F.floor(start / block_words), F.floor(last / block_words))

        def piece(block: Column) -> Column:
            first = F.greatest(block * block_words, start)
            words = F.least((block + 1) * block_words - 1, last) - first + 1
            return F.struct(block.alias("block"), (first - block * block_words).alias("at"),
                            words.alias("words"), F.array_join(
                F.slice(units, (first - start + 1).cast("int"), words.cast("int")), "").alias("piece"))

        return F.when(F.size(units) > 0, F.transform(blocks, piece))

    return bound(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), cut)


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2, text: str = "text", source: str = "source", id: str = "doc_id",
                block_words: int = 128, n_shards: int = 64, seed: int = 7,
                bucket_rows: int = 2_000) -> DataFrame:
    """Cuts ``documents`` into pieces by block and says which output shard takes each piece.

    One row per piece and time it is taken: the columns of the document with ``text`` cut to the piece,
    and ``row_id`` (the same for all pieces of one row), ``size`` (words of the whole text),
    ``source_size``, ``target``, ``block``, ``words`` (of the piece), ``shard`` and ``place`` (a
    pseudorandom order inside the shard).  Pieces that the mix leaves out have a null shard, and so have
    texts that are null or have no words, whose block is null too.  Of the last block that a source
    gives, only the words up to the target are taken.  Nulls in ``source`` are a source.  Input columns
    with the names of results are replaced.
    """
    n_buckets = 1 + documents.count() // bucket_rows
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    order = F.struct(F.col(id).alias("id"), F.xxhash64(F.col(text)).alias("hash"))
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c.lower() != text.lower()]).alias("row"),
        F.col(source).alias("source"), F.col(text).alias("text"), size.alias("size"),
        order.alias("order"), F.pmod(F.xxhash64(order), F.lit(n_buckets)).alias("bucket"))

    # What is wanted of each source, and where each of its buckets begins in its stream of words.
    sizes = saved(rows.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "source-sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("size")), weights, share, most)
    goals = saved(targets.select(F.col("source").alias("goal_of"), F.col("size").alias("source_size"), "target"),
                  "source-goals")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("source", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")).join(
        goals, F.col("source").eqNullSafe(F.col("goal_of"))).select(
        F.struct("source").alias("of"), "bucket", "offset", "source_size", "target")

    # The draws: which source's how-manieth draw goes to which shard, and how many words it takes.
    wanted, whole = F.round("target").cast("long"), F.col("source_size")
    sources = goals.where(whole > 0).select(
        F.col("goal_of").alias("from"), F.xxhash64("goal_of", F.lit(seed)).alias("key"), whole, wanted.alias("wanted"),
        F.ceil(whole / block_words).alias("n_blocks")).withColumn(
        "n_draws", F.floor(F.col("wanted") / whole) * F.col("n_blocks")
        + F.ceil(F.col("wanted") % whole / block_words))
    dealt = sources.select("*", F.inline(dealt_draws(n_shards, seed)("n_draws", "key")))
    ends, turn = F.col("first") + F.col("count"), F.floor(F.col("draw") / F.col("n_blocks"))
    taken_before = turn * whole + F.col("draw") % F.col("n_blocks") * block_words
    draws = (dealt.withColumn("chunk", F.explode(F.sequence("first", ends - 1, F.lit(CHUNK))))
             .repartition("key", "chunk")
             .withColumn("draw", F.explode(F.sequence(
                 "chunk", F.least(F.col("chunk") + CHUNK, ends) - 1)))
             .select("from", _block_of("draw", "n_blocks", "key").alias("number"), "shard",
                     (F.col("wanted") - taken_before).alias("left"), F.xxhash64("key", "draw").alias("place")))

    # The rows meet their offsets by the very columns that number them, so that the texts are shuffled once for
    # both.  A struct with a null equals another, which a null source doesn't.
    upto = Window.partitionBy("of", "bucket").orderBy("order")
    numbered = rows.withColumn("of", F.struct("source")).withColumn("position", F.row_number().over(upto)).withColumn(
        "end", F.sum("size").over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    placed = numbered.join(offsets, ["of", "bucket"])
    start = F.col("offset") + F.col("end") - F.col("size")
    row_id = F.struct("source", "bucket", "position").alias("row_id")
    pieces = (placed.select("row", "source", row_id, "size", "source_size", "target",
                            _pieces(F.col("text"), start, block_words).alias("pieces"))
              .select("row", "source", "row_id", "size", "source_size", "target", F.inline_outer("pieces")))
    # Draws grow with the corpus, which their plan doesn't show: never broadcast them.
    taken = pieces.join(draws.hint("merge"), F.col("source").eqNullSafe(F.col("from"))
                        & (F.col("block") == F.col("number")), "left")
    rest = F.col("left") - F.col("at")  # words that the draw still takes from where the piece begins
    cut = F.array_join(F.slice(F.regexp_extract_all("piece", F.lit(UNIT), F.lit(0)), F.lit(1), rest.cast("int")), "")
    partly, out = (rest > 0) & (rest < F.col("words")), rest <= 0
    return unpacked(taken, **{
        text: F.when(partly, cut).otherwise(F.col("piece")),
        **{c: F.col(c) for c in ("row_id", "size", "source_size", "target", "block")},
        "words": F.when(partly, rest).otherwise(F.col("words")),
        "shard": F.when(out, None).otherwise(F.col("shard")), "place": F.when(out, None).otherwise(F.col("place"))})


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted, beside the targets."""
    mix = mix_sources(table(spark, folder, "documents").select("doc_id", "source", "text"))
    taken = F.sum(F.when(F.col("shard").isNotNull(), F.col("words")).otherwise(0))
    return (mix.groupBy("row_id", "doc_id", "size", "source_size", "target")
            .agg(taken.cast("long").alias("taken")).drop("row_id"))
