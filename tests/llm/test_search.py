"""Ranked search against a search that scores every document by itself."""

import math
import os
import re

import numpy as np
import pytest

from tumbler.llm import search
from tumbler.llm.search import MOST_IMPACT, benchmark_neighbours, exact_product, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def _plain(documents, queries, top=10):
    """(query id, rank, document id, score) of rows of id and text."""
    held = [(i, t) for i, t in ((i, _terms(t)) for i, t in documents) if t]
    n, total = len(held), sum(len(t) for _, t in held)
    df, counts = {}, []
    for _, terms in held:
        counts.append({t: terms.count(t) for t in set(terms)})
        for t in counts[-1]:
            df[t] = df.get(t, 0) + 1
    rows = []
    for query, text in set(queries):
        scores = []
        for (i, terms), tf in zip(held, counts):
            m = 25 + 75 * len(terms) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in _terms(text) if t in tf),
                           i is not None, i))
        best = [s for s in sorted(scores, key=lambda s: (s[:2], s[2] or 0)) if s[0]][:top]
        rows += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(best, 1)]
    return sorted(rows, key=repr)


def test_products_of_any_weights_are_exact():
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 1 << 30, (3, 5000))
    impacts = rng.integers(0, MOST_IMPACT, (5000, 4), endpoint=True)
    weights[0, 0] = 1 << 40
    assert (exact_product(weights, impacts.astype(float)) == weights @ impacts).all()


def test_whole_table_equals_plain_search(spark, data_root):
    folder = os.path.join(data_root, "odd")
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(
        f"{folder}/{name}.parquet").select(*columns).collect()]
    want = _plain(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
    assert sorted(map(tuple, benchmark_neighbours(spark, folder).collect()), key=repr) == want


@pytest.mark.parametrize("tiles", [{}, {"QUERY_TILE": 2, "TERM_TILE": 3, "DOCUMENT_TILE": 4}])
def test_ties_nulls_repeats_and_clashing_columns(spark, monkeypatch, tiles):
    for name, value in tiles.items():
        monkeypatch.setattr(search, name, value)
    documents = [(i % 17, "Same words here", 0) for i in range(40)] + [
        (None, "same words", 0), (90, None, 0), (91, "... !", 0), (92, "ÉTÉ été same", 0), (93, "word " * 5000, 0)]
    queries = [(1, "SAME été"), (1, "SAME été"), (2, "here here, here"), (3, None), (4, "unknown"), (None, "word"),
               (5, "a b c d e f g words")]
    got = rank_documents(spark.createDataFrame(documents, "doc_id long, text string, score int"),
                         spark.createDataFrame(queries, "item_id long, text string"), slab_terms=1)
    assert sorted(map(tuple, got.collect()), key=repr) == _plain([d[:2] for d in documents], queries)


def test_empty_tables(spark):
    documents = spark.createDataFrame([("a", "some text")], "doc_id string, text string")
    queries = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert rank_documents(documents, queries.limit(0)).count() == 0
    assert rank_documents(documents.limit(0), queries).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(documents, queries).collect()] == [(1, 1, "a")]
