"""Quality rules with thresholds that follow the corpus.

Each document is measured once.  A text that is too short or mostly repeats itself fails at
once.  For the others, fixed cutoffs per measure give way to fences taken from the corpus:
mergeable KLL quantile sketches hold the distribution of every measure per language and
source, and merge into one per language.  A document is dropped if a measure lies far above
both its source's and its language's usual range, so a small or odd source can't condemn
its ordinary documents.  A source may stretch its language's limit only so far: one that is
mostly junk doesn't make its junk usual.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbler.llm.common import packed, saved, table, unpacked

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_upper", "n_echoes")
#: What is fenced, as (count, per what, distance above the upper quartile that is always usual).
FENCES = {
    "symbols": ("n_symbols", "n_words", 0.2),
    "word_length": ("word_chars", "n_words", 2.0),
    "upper": ("n_upper", "word_chars", 0.2),
    "dup_lines": ("n_dup_lines", "n_lines", 0.5),
    "echoes": ("n_echoes", "n_words", 0.2),
}
#: Size of the quantile sketches: the rank error is about 0.2 %.
SKETCH_SIZE = 2000


def _pairs(ids: np.ndarray, step: int) -> np.ndarray:
    """Numbers the pairs (ids[i], ids[i + step]), equal pairs alike."""
    return np.unique(ids[:-step] * (ids.max() + 1) + ids[step:], return_inverse=True)[1]


def repeated_words(words: list[bytes], width: int = 8) -> int:
    """How many words lie in a window of ``width`` words that the list holds more than once."""
    if len(words) <= width:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    if len(known) == len(words):
        return 0
    span = 1
    while span < width:
        step = min(span, width - span)
        ids, span = _pairs(ids, step), span + step
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _measure(texts: pd.Series) -> pd.DataFrame:
    def one(data: bytes | None) -> tuple[int, ...]:
        data = data or b""
        words, solid = data.split(), data.translate(None, SPACE)
        lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
        return (len(words), len(solid.decode()), len(data) - len(data.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)), repeated_words(words), len(lines),
                len(data) - len(data.translate(None, UPPER)), sum(map(eq, words, words[1:])))

    return pd.DataFrame([one(t) for t in texts], columns=list(MEASURES), dtype="int64")


def measures(text: Column) -> Column:
    """A struct of counts over a whole text (null: no words): words, code points in words,
    symbols, repeats of earlier lines, words in repeated 8-word windows, lines with a word,
    capital letters A-Z, words equal to the word before them."""
    udf = F.pandas_udf(_measure, T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
    # Spark copies deterministic expressions into filters on them, which would measure each text twice.
    return udf.asNondeterministic()(text.cast("binary"))


def _ratio(count: str, per: str) -> Column:
    return F.col(f"m.{count}") / F.greatest(F.col(f"m.{per}"), F.lit(1))


def _fence(sketch: str, slack: float, spread: float, reach: float = 1) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high + reach * F.greatest(spread * (high - low), F.lit(slack))


def _limit(name: str, slack: float, spread: float, reach: float) -> Column:
    own, whole = _fence(name, slack, spread), _fence(f"all_{name}", slack, spread)
    return F.least(F.greatest(own, whole), _fence(f"all_{name}", slack, spread, reach))


def judge_quality(documents: DataFrame, text: str = "text", lang: str = "lang",
                  source: str = "source", keep: Sequence[str] | None = None, min_words: int = 20, max_repeated: int = 30,
                  spread: float = 3.0, reach: float = 1.5,
                  fences: Mapping[str, tuple[str, str, float]] = FENCES) -> DataFrame:
    """The rows of ``documents`` with their ``MEASURES``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` percent of them in
    repeated windows.  Other rows are kept unless a fenced ratio exceeds the upper quartile by
    more than ``spread`` times the interquartile range (and more than the fence's own slack)
    in both the row's language and source and its whole language, or exceeds the language's upper
    quartile by more than ``reach`` (1 or more) times that distance.  Null languages and sources
    are groups of their own; null and empty texts have no words and fail.  Input columns with the
    names of results are replaced.  All columns, or only those to ``keep``, are returned.  If those leave
    the text out, each text is measured once and its measures are stored; otherwise it is measured
    twice, for the fences and for the verdict, rather than copied.
    """
    rows = packed(documents, keep, m=measures(F.col(text)), lang=F.col(lang), source=F.col(source))
    if keep is not None and text not in keep:
        rows = saved(rows, "measures")
    failed = ((F.col("m.n_words") < min_words)
              | (100 * F.col("m.n_repeat_words") > max_repeated * F.col("m.n_words")))
    by_source = saved(
        rows.where(~failed).groupBy("lang", "source").agg(
            *[F.kll_sketch_agg_double(_ratio(count, per), F.lit(SKETCH_SIZE)).alias(name)
              for name, (count, per, _) in fences.items()]), "sketches")
    by_lang = by_source.groupBy("lang").agg(
        *[F.kll_merge_agg_double(name, F.lit(SKETCH_SIZE)).alias(f"all_{name}") for name in fences])
    limits = saved(
        by_source.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
        .select(F.col("s.lang").alias("of_lang"), F.col("s.source").alias("of_source"),
                *[_limit(name, slack, spread, reach).alias(name)
                  for name, (_, _, slack) in fences.items()]), "limits")
    judged = rows.join(limits, rows.lang.eqNullSafe(limits.of_lang)
                       & rows.source.eqNullSafe(limits.of_source), "left")
    usual = F.lit(True)
    for name, (count, per, _) in fences.items():
        usual = usual & (_ratio(count, per) <= F.col(name))
    return unpacked(judged, **{m: F.col(f"m.{m}") for m in MEASURES}, base_failed=failed,
                    kept=~failed & F.coalesce(usual, F.lit(True)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document under the adaptive quality rules."""
    judged = judge_quality(table(spark, folder, "documents"), keep=["doc_id"])
    return judged.select("doc_id", *MEASURES[:5], "base_failed", "kept")
