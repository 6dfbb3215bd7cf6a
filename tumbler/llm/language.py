"""Tells the language of a text in two steps: first its family, then the language within it.

Linear support vector machines see how often each pair of neighbouring letters occurs.  One
machine for every two families picks the family; machines trained on nothing but the
languages of one family, again one for every two of them, then separate those.  Close
languages are so told apart by their own small differences, not by what sets them off from
all others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbler.llm.common import saved, table

#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
#: What a byte counts as: 0 for no letter, a-z in either case 1 to 26, bytes of other letters above.
CLASSES = bytes((b | 32) - 96 if chr(b).isalpha() and b < 128 else 27 + b % 37 if b > 127 else 0
                for b in range(256))
N_FEATURES = 64 * 64


class Machine(NamedTuple):
    """Separates the classes ``first`` and ``second`` (of which a positive margin means the second)."""
    first: str
    second: str
    weights: np.ndarray
    bias: float


class LanguageModel(NamedTuple):
    """Languages by family; the machines between families, and by family those between languages."""
    families: dict[str, list[str]]
    between: list[Machine]
    within: dict[str, list[Machine]]


def letter_pairs(data: bytes) -> np.ndarray:
    """How often each pair of neighbouring byte classes occurs, scaled to length 1."""
    classes = np.frombuffer(data.translate(CLASSES), np.uint8).astype(np.uint16)
    counts = np.bincount(classes[:-1] * 64 + classes[1:], minlength=N_FEATURES).astype(np.float64)
    counts[0] = 0
    return counts / max(np.linalg.norm(counts), 1)


def _features(texts: pd.Series) -> pd.DataFrame:
    """The letter pairs that occur, and how often."""
    counts = [letter_pairs(t) for t in texts]
    places = [np.flatnonzero(c).astype(np.int32) for c in counts]
    return pd.DataFrame({"places": places, "values": [c[p].astype(np.float32) for c, p in zip(counts, places)]})


def separating_plane(x: np.ndarray, side: np.ndarray, penalty: float = 1e-3,
                     steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear support vector machine (squared hinge loss) that puts rows of ``x``,
    each of length 1 at most, on their ``side`` (-1 or 1).  Both sides weigh the same in sum."""
    share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    plane = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):  # accelerated gradient descent; no curvature of the loss exceeds 4
        missing = np.maximum(1 - side * (x @ ahead), 0)
        slope = penalty * ahead - 2 * x.T @ (share * side * missing)
        before, plane = plane, ahead - slope / (4 + penalty)
        ahead = plane + step / (step + 3) * (plane - before)
    return plane[:-1].astype(np.float64), float(plane[-1])


def _train(sample: DataFrame, members: Mapping[str, Sequence[str]]) -> tuple[list[Machine], dict[str, list[Machine]]]:
    """The machines between families and those within each, all trained at once, a task each."""
    groups = {None: list(members)} | dict(members)
    duels = [(group, *pair) for group, classes in groups.items() for pair in combinations(classes, 2)]
    parts = [(i, "lang" if group is not None else "family", name, side)
             for i, (group, *pair) in enumerate(duels) for name, side in zip(pair, (-1, 1))]
    if not duels:
        return [], {name: [] for name in members}

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")  # sums in the same order whenever a task runs again
        x = np.zeros((len(rows), N_FEATURES), np.float32)
        for row, places, values in zip(x, rows["places"], rows["values"]):
            row[places] = values
        weights, bias = separating_plane(x, rows["side"].to_numpy(np.float32))
        return pd.DataFrame({"duel": [rows["duel"].iloc[0]], "weights": [weights], "bias": [bias]})

    as_both = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name")) for kind in ("lang", "family")])
    known = sample.select("key", "features.places", "features.values", F.inline(as_both))
    wanted = sample.sparkSession.createDataFrame(parts, "duel int, kind string, name string, side int")
    n = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fitted = (known.join(wanted, ["kind", "name"]).repartition(n, "duel").groupBy("duel")
              .applyInPandas(fit, "duel int, weights array<double>, bias double").collect())
    machines: dict[str | None, list[Machine]] = {group: [] for group in groups}
    for r in sorted(fitted, key=lambda r: r.duel):
        group, first, second = duels[r.duel]
        machines[group].append(Machine(first, second, np.array(r.weights), r.bias))
    return machines.pop(None), machines


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         families: Mapping[str, Sequence[str]] = FAMILIES,
                         per_language: int = 1000) -> LanguageModel:
    """Learns from about ``per_language`` rows of each language, chosen by a hash of the text.

    Rows with a null language, or a null text or one without letters, teach nothing.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    family = {code: name for name, codes in families.items() for code in codes}
    members: dict[str, list[str]] = {}
    for code in sorted(counts):
        members.setdefault(family.get(code, code), []).append(code)
    if len(counts) < 2:
        return LanguageModel(members, [], {name: [] for name in members})

    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 32)) / (1 << 32)
    chosen = reduce(lambda a, b: a | b, [(F.col("lang") == code) & (draw < per_language / n)
                                         for code, n in counts.items()])
    of_family = F.create_map(*[F.lit(x) for name, codes in members.items() for c in codes for x in (c, name)])
    features = F.pandas_udf(_features, "struct<places:array<int>,values:array<float>>")
    sample = saved(usable.where(chosen).select(
        "lang", of_family[F.col("lang")].alias("family"), F.xxhash64("text").alias("key"),
        features(F.col("text").cast("binary")).alias("features")), "language-sample")
    return LanguageModel(members, *_train(sample, members))


def _winner(classes: Sequence[str], machines: Sequence[Machine], x: np.ndarray) -> tuple[str, float]:
    """The class that wins most duels (then by the summed margins), and its smallest margin."""
    if len(classes) == 1:
        return classes[0], np.inf
    duels: dict[str, list[float]] = {c: [] for c in classes}
    for m in machines:
        margin = float(x @ m.weights + m.bias)
        duels[m.second].append(margin)
        duels[m.first].append(-margin)
    best = max(classes, key=lambda c: (sum(d > 0 for d in duels[c]), sum(duels[c])))
    return best, min(duels[best])


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1, from the narrowest win): ``und`` and 0 for a null
    text, one without letters, or a model that has seen no language."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        def one(data: bytes | None) -> tuple[str, float]:
            if data is None or not model.families:
                return "und", 0.0
            x = letter_pairs(data)
            family, sure = _winner(list(model.families), model.between, x)
            lang, surer = _winner(model.families[family], model.within[family], x)
            return lang, float(1 / (1 + np.exp(-2 * min(sure, surer))))

        return pd.DataFrame([one(t) for t in texts], columns=["lang", "score"])

    return predict(F.when(text.rlike(r"\p{L}"), text.cast("binary")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, told by a model that has not seen the held-out third."""
    documents = table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = train_language_model(documents.where(fold != 1))
    return documents.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
                            language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
