"""Ranks all documents for a set of queries by exact integer scores, with dense matrix products.

Queries are few beside documents, so documents are reduced to the terms that queries use, and
never compared term by term.  A tile of queries brings a compact vocabulary; weights (queries by
terms) times impacts (terms by documents) gives the scores of a whole tile of documents at once.
The products run in double precision, which is exact for whole numbers up to 2^53.  Terms
are therefore taken a limited number at a time, and weights too large for the limit are split into
digits, so that no partial sum can pass it; sums are kept as 64-bit integers.

Each tile of documents gives its best rows per query, equal scores in order of id, and the
best of these are the result.  So no query's scores are ever gathered in one place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbler.llm.common import saved, table

#: Bytes outside terms (ASCII other than letters and digits) as spaces, A-Z as a-z.
FOLDED = bytes(32 if b < 128 and not chr(b).isalnum() else b | 32 if 65 <= b <= 90 else b for b in range(256))
#: No document's impact of a term is larger; the largest exact whole number in double precision.
MOST_IMPACT, EXACT = 1_000_000, 1 << 53
#: Queries, terms and documents that are multiplied at a time.
QUERY_TILE, TERM_TILE, DOCUMENT_TILE = 256, 2048, 2048


class QueryTile(NamedTuple):
    """Some queries (by number) and their terms: entry ``i`` says that query ``query[i]`` of the tile has
    its vocabulary's term ``term[i]`` with ``weight[i]``."""
    numbers: np.ndarray
    vocabulary: np.ndarray
    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return (text or b"").translate(FOLDED).split()


def exact_product(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """``weights @ impacts`` of whole numbers from 0, impacts up to ``MOST_IMPACT``, without rounding."""
    total = np.zeros((len(weights), impacts.shape[1]), np.int64)
    for start in range(0, weights.shape[1], TERM_TILE):
        digits, part = weights[:, start:start + TERM_TILE], impacts[start:start + TERM_TILE]
        base, scale = EXACT // (MOST_IMPACT * TERM_TILE), 1
        while digits.any():
            total += scale * ((digits % base).astype(np.float64) @ part).astype(np.int64)
            digits, scale = digits // base, scale * base
    return total


def query_tiles(queries: list[Counter], number: dict[bytes, int], weight: np.ndarray) -> list[QueryTile]:
    """Cuts queries (their terms with counts) into tiles; ``weight`` is by the terms' ``number``."""
    tiles = []
    for start in range(0, len(queries), QUERY_TILE):
        part = queries[start:start + QUERY_TILE]
        query = np.repeat(np.arange(len(part)), [len(q) for q in part])
        used = np.array([number[t] for q in part for t in q], np.int64)
        count = np.array([n for q in part for n in q.values()], np.int64)
        vocabulary, term = np.unique(used, return_inverse=True)
        tiles.append(QueryTile(np.arange(start, start + len(part)), vocabulary, query, term,
                               count * weight[used]))
    return tiles


def best_of_tile(tile: QueryTile, document: np.ndarray, term: np.ndarray, impact: np.ndarray,
                 n_documents: int, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, documents and scores of the ``top`` documents of each query with a score above 0;
    of equal scores, the documents with lower numbers.  Entry ``i`` is a document's impact of a term."""
    place = np.searchsorted(tile.vocabulary, term)
    place[place == len(tile.vocabulary)] = 0
    used = tile.vocabulary[place] == term if len(tile.vocabulary) else np.zeros(len(term), bool)
    impacts = np.zeros((len(tile.vocabulary), n_documents))
    impacts[place[used], document[used]] = impact[used]
    weights = np.zeros((len(tile.numbers), len(tile.vocabulary)), np.int64)
    weights[tile.query, tile.term] = tile.weight
    scores = exact_product(weights, impacts)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
    found = np.take_along_axis(scores, best, axis=1)
    row, column = np.nonzero(found > 0)
    return tile.numbers[row], best[row, column], found[row, column]


def _count_terms(documents: DataFrame, id: str, text: str, number: dict[bytes, int]) -> DataFrame:
    """``id``, ``n_terms`` (all, with repeats) and the terms in ``number`` with their counts."""
    shared = documents.sparkSession.sparkContext.broadcast(number)

    @F.arrow_udf("struct<n_terms:bigint,terms:array<int>,counts:array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        known, sizes, ends, found, counts = shared.value, [], [0], [], []
        for text in texts:
            words = terms(text.as_py())
            held = Counter(map(known.get, words))
            held.pop(None, None)
            sizes.append(len(words))
            found += held.keys()
            counts += held.values()
            ends.append(len(found))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32()))
                 for x in (found, counts)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists],
                                          ["n_terms", "terms", "counts"])

    return documents.select(F.col(id).alias("id"), counted(F.col(text).cast("binary")).alias("c")).select(
        "id", "c.n_terms", "c.terms", "c.counts").where("n_terms > 0")


def rank_documents(documents: DataFrame, queries: DataFrame, id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text", top: int = 10, fullness: int = 75,
                   slab_terms: int = 2_000_000) -> DataFrame:
    """The ``top`` documents of every query: ``query_id``, ``rank``, ``id`` and ``score``.

    A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``, with ``N`` documents that have terms and
    ``df`` that have this one.  In a document it counts ``10^9 tf // (1000 tf + 8 m)`` times, where ``m``
    is ``100 - fullness + fullness * n * N // L`` for ``n`` terms in the document and ``L`` in all.  Sums
    run over a query's terms with repeats.  Only scores above 0 are returned, equal ones by
    ascending id (null first).

    Null texts have no terms.  Repeated rows of ``documents`` are ranked each; queries equal in id
    and text count once.  Queries are taken in slabs of about ``slab_terms`` different terms, which
    are what the driver and every task hold at a time; documents are read once per slab.
    """
    spark = documents.sparkSession
    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_slabs = 1 + size // (8 * slab_terms)
    slabs = [_rank_slab(documents, asked.where(F.pmod(F.xxhash64("text"), F.lit(n_slabs)) == slab),
                        id, text, top, fullness) for slab in range(n_slabs)]
    result = slabs[0]
    for slab in slabs[1:]:
        result = result.unionByName(slab)
    return result.select(F.col("query").alias(query_id), "rank", F.col("id").alias(id), "score")


def _rank_slab(documents: DataFrame, queries: DataFrame, id: str, text: str, top: int,
               fullness: int) -> DataFrame:
    spark = documents.sparkSession
    asked = [(r.query, Counter(terms(r.text))) for r in
             queries.select("query", F.col("text").cast("binary")).collect()]
    number = {t: i for i, t in enumerate(dict.fromkeys(t for _, q in asked for t in q))}
    counted = saved(_count_terms(documents, id, text, number), "term-counts")
    n_documents, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    weight = np.full(len(number), math.floor(1000 * math.log(2 * n_documents + 2)), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[r.term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * r["count"] + 1)))
    tiles = spark.sparkContext.broadcast(query_tiles([q for _, q in asked], number, weight))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, DOCUMENT_TILE) for b in batches for i in range(0, len(b), DOCUMENT_TILE)):
            batch = batch.take(pc.sort_indices(batch.column("id"), null_placement="at_start"))
            own, found = batch.column("n_terms").to_numpy(), batch.column("terms")
            document = np.repeat(np.arange(len(batch)), np.diff(found.offsets.to_numpy()))
            tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
            m = 100 - fullness + fullness * own * n_documents // n_terms
            impact = 1_000_000_000 * tf // (1000 * tf + 8 * m[document])
            for tile in tiles.value:
                query, best, score = best_of_tile(tile, document, found.flatten().to_numpy(), impact,
                                                  len(batch), top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), batch.column("id").take(pa.array(best)), pa.array(score)],
                    ["number", "id", "score"])

    schema = T.StructType([T.StructField("number", T.LongType()), counted.schema["id"],
                           T.StructField("score", T.LongType())])
    best_first = Window.partitionBy("number").orderBy(F.desc("score"), F.asc("id"))
    ranked = (counted.mapInArrow(rank, schema).withColumn("rank", F.row_number().over(best_first))
              .where(F.col("rank") <= top))
    names = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(asked)], T.StructType(
        [T.StructField("number", T.LongType()), queries.schema["query"]]))
    return ranked.join(names, "number")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
