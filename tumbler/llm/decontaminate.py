"""Finds benchmark passages in training texts by winnowing.

A text's fingerprints are the smallest hash of ``GRAM`` consecutive words in every window of
``window`` words.  Equal windows have equal smallest hashes, so joining the fingerprints of
training and benchmark texts misses no shared window, though it moves only a few
hashes per text.  Each hit is then extended: the windows it stands for are compared as
words, and all occurrences are marked.  Everything is done with DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbler.llm.common import bound, packed, saved, table, text_key, unpacked

#: What stands between words: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words in a hashed gram, at most; shorter windows are hashed whole.
GRAM = 5


def text_words(text: Column) -> Column:
    """The words of ``text``: runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  None for a null text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), GAP), "")


def window_minima(words: Column, length: int) -> Column:
    """For every window of ``length`` words, the smallest hash of the grams inside it."""
    gram = min(GRAM, length)
    inside = length - gram + 1

    def minima(w: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(0), F.size(w) - gram),
                            lambda i: F.xxhash64(*[w[i + j] for j in range(gram)]))
        return bound(grams, lambda g: F.transform(
            F.sequence(F.lit(1), F.size(g) - (inside - 1)),
            lambda s: F.array_min(F.slice(g, s, inside))))

    return bound(words, lambda w: F.when(F.size(w) >= length, minima(w))
                 .otherwise(F.array().cast("array<bigint>")))


def _fingerprints(words: Column, length: int) -> Column:
    return F.transform(F.array_distinct(window_minima(words, length)),
                       lambda h: F.struct(F.lit(length).alias("length"), h.alias("hash")))


def _windows(words: Column, length: int, wanted: Column | None = None) -> Column:
    """(length, start, window as text) of the windows of ``length`` words, or of those whose
    fingerprint is among ``wanted``."""
    def windows(w: Column) -> Column:
        minima = window_minima(w, length)
        marked = F.transform(minima, lambda h, i: F.struct(i.alias("start"), h.alias("hash")))
        if wanted is not None:
            marked = F.filter(marked, lambda x: F.array_contains(
                wanted, F.struct(F.lit(length).alias("length"), x["hash"].alias("hash"))))
        return F.transform(marked, lambda x: F.struct(
            F.lit(length).alias("length"), x["start"].alias("start"), x["hash"].alias("hash"),
            F.array_join(F.slice(w, x["start"] + 1, length), " ").alias("window")))

    return bound(words, windows)


def _covered(spans: Column) -> Column:
    """How many words the (start, length) spans cover."""
    def add(so_far: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct(
            F.greatest(so_far["end"], end).alias("end"),
            (so_far["n"] + F.greatest(end - F.greatest(so_far["end"], span["start"]), F.lit(0)))
            .cast("long").alias("n"))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.sort_array(spans), start, add)["n"]


def benchmark_windows(benchmark: DataFrame, id: str, text: str, window: int) -> DataFrame:
    """The windows of every benchmark item: ``window`` words each, or the whole item if it has
    fewer words.  Items without words have none."""
    items = benchmark.select(F.col(id).cast("string").alias("item"),
                             text_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    by_length = F.array(*[F.when(F.least(F.size("words"), F.lit(window)) == n,
                                 _windows(F.col("words"), n)) for n in range(1, window + 1)])
    return items.select("item", F.inline(F.flatten(F.filter(by_length, lambda x: x.isNotNull()))))


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                         item_id: str = "item_id", item_text: str = "text", window: int = 13,
                         min_percent: int = 5) -> DataFrame:
    """The rows of ``documents`` with ``n_words``, ``n_hit`` (words inside any occurrence of a
    benchmark window), ``items`` (ids of the items hit, as sorted strings) and ``contaminated``.

    A row is contaminated if at least ``min_percent`` of its words, and at least one, are hit.
    Null and empty texts have no words and are clean; benchmark rows without words hit
    nothing, equal ids count once and null ids aren't listed.  Input columns with the names
    of results are replaced.
    """
    known = saved(benchmark_windows(benchmark, item_id, item_text, window), "benchmark")
    lengths = sorted(r.length for r in known.select("length").distinct().collect())
    texts = documents.select(F.col(text).alias("text"), text_key(F.col(text)).alias("key"))

    # Fingerprints that a text shares with the benchmark.
    prints = F.concat(F.array().cast("array<struct<length:int,hash:bigint>>"),
                      *[_fingerprints(F.col("words"), n) for n in lengths])
    shared = (texts.select("key", text_words(F.col("text")).alias("words"))
              .select("key", F.inline(prints))
              .join(known.select("length", "hash").distinct(), ["length", "hash"])
              .groupBy("key").agg(F.collect_set(F.struct("length", "hash")).alias("wanted")))
    shared = saved(shared, "shared")

    # The windows behind them, compared as words; equal texts are searched once.
    extended = F.concat(F.array().cast("array<struct<length:int,start:int,hash:bigint,window:string>>"),
                        *[_windows(F.col("words"), n, F.col("wanted")) for n in lengths])
    found = saved(
        texts.join(shared, "key").groupBy("key").agg(F.first("text").alias("text"),
                                                     F.first("wanted").alias("wanted"))
        .select("key", "wanted", text_words(F.col("text")).alias("words"))
        .select("key", F.inline(extended))
        .join(known.select("window").distinct(), "window"), "found")
    hits = found.groupBy("key").agg(
        _covered(F.collect_set(F.struct("start", "length"))).alias("n_hit"))
    items = (found.select("key", "window").distinct()
             .join(known.select("window", "item").distinct(), "window")
             .groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("items")))
    verdicts = saved(hits.join(items, "key").select(F.col("key").alias("of"), "n_hit", "items"),
                     "verdicts")

    rows = packed(documents, key=text_key(F.col(text)), n_words=F.size(F.array_remove(
        F.split(F.coalesce(F.col(text), F.lit("")), GAP), "")).cast("long"))
    joined = rows.join(verdicts, rows.key == verdicts.of, "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return unpacked(joined, n_words=F.col("n_words"), n_hit=n_hit,
                    items=F.coalesce("items", F.array().cast("array<string>")),
                    contaminated=(n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = find_benchmark_words(table(spark, folder, "documents").select("doc_id", "text"),
                                 table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")
