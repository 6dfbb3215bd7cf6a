"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn.  Damaged ones lack turns, repeat them, or have them empty, cut off or under
the wrong role.  Each turn can be kept, given another role or deleted, and empty turns can be
inserted.  The states of a conversation so far (nothing, after a system, user or assistant turn)
at each of its turns form a lattice, whose steps are edits.

Two searches run through the lattice by Dijkstra's method, one from the start and one from the
sound ends.  They stop only when no path through both could be as cheap as the best one found, so
that every crossing of equal cost is known.  Of the cheapest paths, the one whose edits read
least in alphabetical order is taken.

Turns are sorted and dealt to tasks in stretches of similar size.  A conversation that spans several is
searched in all of them at once, for every state that it can enter and leave a stretch with; a
short pass over these costs then picks the states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbler.llm.common import saved, text_key
from tumbler.session import shared_dir

BLANKS = " \t\n\v\f\r"
#: States of a sound conversation, the next state by role initial, and the states it may end in.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ENDS = (START, ASSISTANT)
#: The state after a turn with the role that is due, and what the edits cost.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Neighbours of role initials that are in order.
IN_ORDER = {("s", "u"), ("u", "a"), ("a", "u")}

Step = tuple[str, int, int, int]  # edit, state before, state after, cost
INSERTS: list[Step] = [("I", q, to, INSERT) for q, to in DUE.items()]


@lru_cache(maxsize=None)
def steps(initial: str, fault: str | None) -> list[Step]:
    """What can be done with a turn, by its role's initial and its fault."""
    found = [("D", q, q, DELETE) for q in DUE]
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        found += [("K", q, to, extra) for q, to in NEXT.get(initial, {}).items()]
        found += [("R", q, to, RENAME + extra) for q, to in DUE.items()]
    return found


def cheapest_edits(turns: Sequence[tuple[str, str | None]], start: int = START, ends: Sequence[int] = ENDS,
                   insert_last: bool = True) -> tuple[int, str] | None:
    """Cost and edits that lead ``turns`` (role initial and fault) from state ``start`` to one of ``ends``.

    Of equal costs, the alphabetically least edits.  Without ``insert_last``, nothing is inserted
    after the last turn.  ``None``: there is no way."""
    n = len(turns)
    inserts = [INSERTS] * n + [INSERTS if insert_last else []]
    moves = [steps(*t) for t in turns]
    after = lambda i, q: ([(e, i + 1, to, c) for e, p, to, c in moves[i] if p == q] if i < n else []) + [
        (e, i, to, c) for e, p, to, c in inserts[i] if p == q]
    before = lambda i, q: ([(e, i - 1, p, c) for e, p, to, c in moves[i - 1] if to == q] if i else []) + [
        (e, i, p, c) for e, p, to, c in inserts[i] if to == q]
    nodes = (after, before)
    reached = ({(0, start): 0}, {(n, q): 0 for q in ends})
    heaps = [[(c, node) for node, c in side.items()] for side in reached]
    settled: tuple[dict, dict] = ({}, {})
    best = min((c for node, c in reached[0].items() if node in reached[1]), default=inf)
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost
        for _, i, q, c in nodes[side](*node):
            if cost + c < reached[side].get((i, q), inf):
                reached[side][i, q] = cost + c
                heappush(heaps[side], (cost + c, (i, q)))
            best = min(best, cost + c + reached[1 - side].get((i, q), inf))
    if best == inf:
        return None

    # Nodes before the crossings that lie on a cheapest path.
    there, back = settled[0], settled[1] | dict.fromkeys([(n, q) for q in ends], 0)
    held = [node for node, cost in there.items() if cost + back.get(node, inf) == best or any(
        cost + c + back.get((i, q), inf) == best for _, i, q, c in after(*node))]
    on_path = set(held)
    while held:
        node = held.pop()
        for _, i, q, c in before(*node):
            if (i, q) not in on_path and there.get((i, q), inf) + c == there[node]:
                on_path.add((i, q))
                held.append((i, q))
    edits, cost, node = [], 0, (0, start)
    while cost + back.get(node, inf) != best or back[node] or node[0] < n:
        edit, i, q, c = min(
            (e, i, q, c) for e, i, q, c in after(*node) if cost + c + back.get((i, q), inf) == best
            or (i, q) in on_path and there[i, q] == cost + c)
        edits.append(edit)
        cost, node = cost + c, (i, q)
    return best, "".join(edits)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
    """Neighbouring rows with the same first column."""
    return groupby((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))),
                   key=lambda row: row[0])


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held) if held else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held.clear()
    yield batch()


def _with_types(batches: Iterator[pa.RecordBatch], rows, fields: str, *own: str) -> Iterator[pa.RecordBatch]:
    """``rows(batches)`` as batches: columns ``own`` have the types they come with, then ``fields``."""
    first = next(batches, None)
    if first is None:
        return
    given = [pa.field(name, first.schema.field(name).type) for name in own]
    named = [pa.field(*f.split(":")) for f in fields.split()]

    def all_batches() -> Iterator[pa.RecordBatch]:
        yield first
        yield from batches

    yield from _batches(rows(all_batches()), pa.schema(given + named))


def _stretch_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What it costs conversations to pass through a stretch from each state to each other; equal costs
    are told apart by ``place``, the order of the edits among those from the same state."""
    def rows(all_batches):
        for own, turns in _conversations(all_batches):
            turns = list(turns)
            part, is_last = turns[0][1], turns[0][2]
            kinds = [t[3:5] for t in turns]
            for start in DUE:
                found = {q: cheapest_edits(kinds, start, (q,), is_last) for q in (ENDS if is_last else DUE)}
                order = sorted((f[1], q) for q, f in found.items() if f)
                for place, (_, q) in enumerate(order):
                    yield own, part, start, q, found[q][0], place, kinds[-1][0]
    return _with_types(batches, rows, "part:int32 start:int32 end:int32 cost:int64 place:int32 initial:string", "id")


def _stretch_states(costs: pa.Table) -> pa.Table:
    """The states in which one conversation enters and leaves its stretches."""
    rows = costs.to_pylist()
    parts = sorted({r["part"] for r in rows})
    by_start: dict[tuple[int, int], list[dict]] = {}
    for r in rows:
        by_start.setdefault((r["part"], r["start"]), []).append(r)
    rest, chosen = dict.fromkeys(DUE, 0), {}
    for part in reversed(parts):
        for start in DUE:
            chosen[part, start] = min(by_start.get((part, start), []), default=None, key=lambda r: (
                r["cost"] + rest[r["end"]], r["place"]))
        rest = {q: r["cost"] + rest[r["end"]] if (r := chosen[part, q]) else inf for q in DUE}
    state, found, initial = START, [], None
    for part in parts:
        r = chosen[part, state]
        found.append({"id": r["id"], "part": part, "start": state, "end": r["end"],
                      "before": initial, "is_last": part == parts[-1]})
        state, initial = r["end"], r["initial"]
    return pa.Table.from_pylist(found, pa.schema(
        [costs.schema.field("id"), ("part", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
         ("before", pa.string()), ("is_last", pa.bool_())]))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(all_batches):
        for own, turns in _conversations(all_batches):
            turns = list(turns)
            part, start, end, before, is_last = turns[0][1:6]
            state = START if start is None else start
            _, edits = cheapest_edits([t[6:8] for t in turns], state, ENDS if end is None else (end,),
                                      is_last is not False)
            left = iter(turns)
            for number, edit in enumerate(edits):
                if edit == "I":
                    state = DUE[state]
                    yield own, None, NAMES[state], "", part, number, edit, INSERT, None, False
                    continue
                *_, initial, fault, turn, role, text = next(left)
                wrong = before is not None and (before, initial) not in IN_ORDER
                before = initial
                _, _, to, cost = next(s for s in steps(initial, fault) if s[:2] == (edit, state))
                state = to
                yield (own, turn, NAMES[state] if edit == "R" else role, text, part, number, edit, cost,
                       fault, wrong)
    return _with_types(batches, rows, "part:int32 number:int32 edit:string cost:int32 fault:string "
                       "out_of_order:bool", "id", "turn", "role", "text")


def repair_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound, one row per turn and inserted turn.

    Columns: ``id``, ``turn``, ``role`` and ``text`` after the edit; ``part`` and ``number`` (their order);
    ``edit``: ``K`` (kept), ``R`` (new role), ``D`` (deleted: no longer in the conversation) or ``I``
    (inserted, with no text and no turn number); ``cost``; the turn's first ``fault``: ``blank``,
    ``duplicate`` (role and text occur earlier in the conversation) or ``truncated`` (doesn't end in
    ``.``, ``!`` or ``?``); and ``out_of_order``: its role can't follow that of the turn before.

    Turns are taken by number, null first, and those with equal numbers by role and then by a hash of
    the text.  Null ids are one conversation.  A null text is blank; a null or unknown role fits nowhere.
    Blank turns and duplicates have to go; a truncated turn costs extra unless it goes.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    own = saved(turns.select(F.col(id).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                             F.col(text).alias("text"), text_key(F.col(text)).alias("key"),
                             F.monotonically_increasing_id().alias("row")), "turns")
    place = F.struct("turn", "row")
    repeated = own.groupBy("id", "role", "key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").select(F.col("id").alias("of"), F.col("role").alias("as"), F.col("key").alias("said"), "first")
    solid = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    fault = (F.when(solid == "", "blank").when(place != F.col("first"), "duplicate")
             .when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated"))
    judged = own.join(repeated, own.id.eqNullSafe(F.col("of")) & own.role.eqNullSafe(F.col("as"))
                      & (own.key == F.col("said")), "left").select(
        "id", "turn", "role", "text", "row", F.col("key.k1").alias("hash"),
        F.coalesce(F.left("role", F.lit(1)), F.lit("")).alias("initial"), fault.alias("fault"))

    # Stretches of turns.  Their bounds are sampled, so they are kept for all later steps.
    order = ["id", "turn", "role", "hash", "row"]
    cut = (judged.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
           .sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint())
    outer = cut.groupBy("part").agg(F.min(F.struct("id")).alias("a"), F.max(F.struct("id")).alias("b")).select(
        "part", F.explode(F.array("a", "b")).alias("c")).distinct()
    of_one = Window.partitionBy("c")
    spanning = outer.select(F.col("c.id").alias("of"), F.col("part").alias("at"), (
        F.max("part").over(of_one) == F.col("part")).alias("is_last"), F.count(F.lit(1)).over(of_one).alias("n")).where(
        "n > 1").drop("n")  # at most two rows a stretch
    here = lambda t: cut.id.eqNullSafe(t["of"]) & (cut.part == t["at"])
    key = cut.schema["id"]
    costs = cut.join(F.broadcast(spanning), here(spanning)).select(
        "id", "part", "is_last", "initial", "fault").mapInArrow(_stretch_costs, T.StructType([
            key, *T.StructType.fromDDL("part int, start int, end int, cost long, place int, initial string")]))
    states = costs.groupBy("id").applyInArrow(_stretch_states, T.StructType([key, *T.StructType.fromDDL(
        "part int, start int, end int, before string, is_last boolean")])).withColumnsRenamed(
        {"id": "of", "part": "at"})
    return cut.join(F.broadcast(states), here(states), "left").select(
        "id", "part", "start", "end", "before", "is_last", "initial", "fault", "turn", "role", "text").mapInArrow(
        _edited, T.StructType([key, *(cut.schema[c] for c in ("turn", "role", "text")), *T.StructType.fromDDL(
            "part int, number int, edit string, cost int, fault string, out_of_order boolean")]))


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(all_batches):
        for own, edits in _conversations(all_batches):
            faults, audit, digest = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], hashlib.sha256()
            cost = wrong = distinct = 0
            lowest = highest = None
            between = b""
            for _, turn, role, text, edit, paid, fault, out_of_order in edits:
                audit.append(edit)
                cost, wrong = cost + paid, wrong + out_of_order
                if fault:
                    faults[fault] += 1
                if turn is not None and turn != highest:
                    lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            gaps = 0 if lowest is None else highest - lowest + 1 - distinct
            yield own, gaps, *faults.values(), wrong, cost, "".join(audit), digest.hexdigest()
    return _with_types(batches, rows, "gaps:int64 blank:int64 duplicate:int64 truncated:int64 illegal:int64 "
                       "cost:int64 audit:string repaired_sha256:string", "id")


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: missing turn numbers (``gaps``), faults by kind,
    turns out of order (``illegal``), ``cost``, all edits in order (``audit``), and the SHA-256 of the
    repaired turns, each as ``role:text`` on a line of its own.

    A checksum has to see its text in order, so a conversation is read by one task, a batch at a time."""
    n = int(edits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (edits.repartition(n, "id").sortWithinPartitions("id", "part", "number")
            .select("id", "turn", "role", "text", "edit", "cost", "fault", "out_of_order")
            .mapInArrow(_reports, T.StructType([edits.schema["id"], *T.StructType.fromDDL(
                "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string, repaired_sha256 string")])))
