"""Near-duplicate groups by SimHash fingerprints, found with a Golay-code index.

A fingerprint has 64 bits; a bit is set if over half the shingle hashes have it.  To find
all pairs of fingerprints that differ in at most two bits without comparing them all, a
fingerprint is cut into three segments of at most 23 bits, the block length of the perfect
binary Golay code.  However two differing bits fall, one segment is equal and the segment
after it (cyclically) differs in at most one bit.  The equal one is used as it is.  The
other is decoded to a codeword: a stored segment to the one nearest to it, a sought segment
to every codeword within four bits (one or six of them), which must include the nearest
codeword of any segment one bit away.  Equal keys are joined and the distance is verified.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbler.llm.common import packed, saved, table, unpacked
from tumbler.llm.components import connected_components

#: Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b110001110101
#: First bit and length of the segments of a fingerprint.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: The most differing bits for which the three segments find every pair.
MOST_BITS = 2


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash (as a signed long) of the words of ``text``, A-Z lower-cased.

    Shingles are ``shingle_words`` words joined by a space, repeats included; a shorter text
    is one shingle.  A null text and a text without words have fingerprint 0."""

    def fingerprint(data: bytes | None) -> int:
        words = (data or b"").lower().split()
        if not words:
            return 0
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
        total, bits = 0, np.zeros(64, np.int64)
        while len(part := np.fromiter((xxhash.xxh64_intdigest(s, 42)
                                       for s in islice(shingles, 1 << 16)), np.dtype("<u8"))):
            total += len(part)
            bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * bits > total, bitorder="little").view("<i8")[0])

    @F.pandas_udf(T.LongType())
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype="int64")

    return of_texts(text.cast("binary"))


def _remainder(vectors: np.ndarray) -> np.ndarray:
    """The 11-bit syndromes of 23-bit vectors: their remainders by the generator."""
    rest = vectors.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GOLAY << bit - 11)
    return rest


def _errors() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome, the error patterns of up to four bits that lead to a codeword, lightest
    first (six places), and how many there are."""
    patterns = [sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)]
    near, count = np.zeros((1 << 11, 6), np.int64), np.zeros(1 << 11, np.int64)
    for pattern, syndrome in zip(patterns, _remainder(np.array(patterns))):
        near[syndrome, count[syndrome]] = pattern
        count[syndrome] += 1
    return near, count


ERRORS, N_ERRORS = _errors()


def _keys(fingerprints: np.ndarray, sought: bool) -> list[np.ndarray]:
    """Join keys of each fingerprint: segment number, equal segment, codeword index."""
    parts = [fingerprints >> start & (1 << length) - 1 for start, length in SEGMENTS]
    places = np.arange(6 if sought else 1)
    keys, valid = [], []
    for i, exact in enumerate(parts):
        fuzzy = parts[(i + 1) % 3]
        syndrome = _remainder(fuzzy)
        codewords = (fuzzy[:, None] ^ ERRORS[syndrome][:, places]) >> 11
        keys.append(i << 40 | exact[:, None] << 12 | codewords)
        valid.append(places < N_ERRORS[syndrome][:, None])
    keys, valid = np.hstack(keys), np.hstack(valid)
    return [k[v] for k, v in zip(keys, valid)]


@F.pandas_udf(T.ArrayType(T.LongType()))
def stored_keys(fingerprints: pd.Series) -> pd.Series:
    return pd.Series(_keys(fingerprints.to_numpy("int64"), sought=False))


@F.pandas_udf(T.ArrayType(T.LongType()))
def sought_keys(fingerprints: pd.Series) -> pd.Series:
    return pd.Series(_keys(fingerprints.to_numpy("int64"), sought=True))


def near_fingerprints(fingerprints: DataFrame, fingerprint: str, max_bits: int) -> DataFrame:
    """Every pair ``a`` < ``b`` of the distinct fingerprints that differ in at most
    ``max_bits`` (up to 2) bits."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}, not {max_bits}")
    own = F.col(fingerprint)
    stored = fingerprints.select(own.alias("a"), F.explode(stored_keys(own)).alias("key"))
    sought = fingerprints.select(own.alias("b"), F.explode(sought_keys(own)).alias("key"))
    return (stored.join(sought, "key")
            .where((F.col("a") < F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicate_groups(documents: DataFrame, text: str = "text", id: str = "doc_id",
                          shingle_words: int = 3, max_bits: int = 2,
                          keep: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``documents`` with ``fingerprint``, ``component_id`` and ``is_kept``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and linked rows
    form a group, also over several links.  ``component_id`` is the group's smallest id
    (null if all ids are null).  ``is_kept`` holds for exactly one row of each group, one
    with the smallest id, also if ids or whole rows repeat.  Columns of these names in
    the input are replaced.  The rows, or only their columns to ``keep``, are written once to
    the shared folder.
    """
    rows = saved(packed(documents, keep, id=F.col(id), number=F.monotonically_increasing_id(),
                        fingerprint=simhash(F.col(text), shingle_words)), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "number"))
    distinct = saved(rows.groupBy("fingerprint").agg(first.alias("first")), "distinct")
    groups = connected_components(near_fingerprints(distinct, "fingerprint", max_bits), "a", "b")
    member = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first")
    firsts = member.groupBy("component").agg(F.min("first").alias("first"))
    classes = member.drop("first").join(firsts, "component").select(
        F.col("fingerprint").alias("of"), "first")
    marked = rows.join(classes, rows.fingerprint == classes.of)
    return unpacked(marked, fingerprint=F.col("fingerprint"), component_id=F.col("first.id"),
                    is_kept=F.col("number") == F.col("first.number"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    documents = table(spark, folder, "documents")
    groups = near_duplicate_groups(documents, shingle_words=3, max_bits=2, keep=["doc_id"])
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
