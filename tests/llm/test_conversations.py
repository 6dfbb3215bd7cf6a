"""Conversation repair on made-up turns: cheapest edits, long conversations in stretches, odd rows."""

import random
from itertools import product

import pytest

from tumbler.llm.conversations import DUE, ENDS, INSERT, START, cheapest_edits, repair_conversations, repair_reports, steps

KINDS = list(product(("s", "u", "a", ""), (None, "blank", "truncated")))


def _plain(turns, start, ends, insert_last):
    """The best way by trying all, a turn at a time."""
    best = {start: (0, "")}
    for i in range(len(turns) + 1):
        if i < len(turns) or insert_last:
            for _ in range(4):
                for q, (cost, edits) in list(best.items()):
                    new = (cost + INSERT, edits + "I")
                    best[DUE[q]] = min(best.get(DUE[q], new), new)
        if i < len(turns):
            after = {}
            for edit, q, to, cost in steps(*turns[i]):
                if q in best:
                    new = (best[q][0] + cost, best[q][1] + edit)
                    after[to] = min(after.get(to, new), new)
            best = after
    return min((best[q] for q in ends if q in best), default=None)


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_edits_equal_a_search_of_everything(seed):
    rng = random.Random(seed)
    for _ in range(1500):
        turns = rng.choices(KINDS, k=rng.randrange(12))
        start, insert_last = rng.choice((START, START, *DUE)), rng.random() < 0.7
        ends = rng.choice((ENDS, ENDS, *((q,) for q in DUE)))
        assert cheapest_edits(turns, start, ends, insert_last) == _plain(turns, start, ends, insert_last)


def test_a_conversation_over_many_stretches_is_repaired_as_one(spark):
    rng = random.Random(3)
    turns = [(7, i // 2, rng.choice(("user", "assistant", "system", None)), rng.choice((f"{i}.", f"{i}", "Yes.", " ")))
             for i in range(3000)]
    turns += [(i, 0, "user", "Alone?") for i in (5, 6, 8)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    edits = repair_conversations(table)
    assert edits.where("id = 7").select("part").distinct().count() > 3
    rows = edits.where("id = 7").orderBy("part", "number").collect()
    report = repair_reports(edits).where("id = 7").first()
    assert len([r for r in rows if r.edit != "I"]) == 3000 and report.cost == sum(r.cost for r in rows)
    assert report.audit == "".join(r.edit for r in rows)
    kept = "".join(r.role[0] for r in rows if r.edit != "D").removeprefix("s")
    assert kept == "ua" * (len(kept) // 2)
    one = spark.createDataFrame(turns[:3000], table.schema)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        whole = repair_reports(repair_conversations(one)).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert whole == report
    assert {r.id: r.audit for r in repair_reports(edits).where("id <> 7").collect()} == {5: "D", 6: "D", 8: "D"}


def test_nulls_repeated_rows_and_clashing_columns(spark):
    rows = [(None, 1, "user", "Hello.", 1), (None, 2, "assistant", "Hi.", 1), (None, 2, "assistant", "Hi.", 1),
            (1, None, None, None, 1), (2, 5, "system", "Be kind.", 1), (2, 9, "user", "Well?", 1),
            (2, 9, "robot", "Yes", 1), (3, 1, "assistant", "x" * 100_000 + ".", 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    found = {r.id: r for r in repair_reports(repair_conversations(table)).collect()}
    short = {k: (r.audit, r.cost, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for k, r in found.items()}
    assert short == {None: ("KKD", 2, 0, 0, 1, 0, 1), 1: ("D", 2, 0, 1, 0, 0, 0),
                     2: ("RDR", 4, 3, 0, 0, 1, 2), 3: ("D", 2, 0, 0, 0, 0, 0)}
    assert repair_conversations(table.limit(0)).count() == 0
