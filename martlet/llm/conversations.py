"""Repair the structure of conversations at the least cost.

A sound conversation is empty or has an optional system turn and then pairs of a
user and an assistant turn. Turns are kept, given another role, deleted or
inserted, each at its price. The cheapest repair is a lightest derivation: an item
says that the first turns are dealt with and which role came last, edits lead from
item to item, and an agenda yields the items in the order of their cost and of the
edits' initials. The first derivation to reach an item is its lightest.

Only one letter a turn goes into the search. Turns are numbered once, in order, and
the edits find the turns by their number, so a long conversation's texts are never
gathered in one place.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.frames import stored
from martlet.llm.line_dedup import BLANKS

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Roles that may follow the last one: none yet, system, user, assistant. A repair ends without turns or with an assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
GOALS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Turns searched at a time; what all open derivations have in common is settled in between.
STRETCH = 512
#: Turns in one piece of a conversation while the letters are put together.
PIECE_BITS = 16

Derivations = dict[str, tuple[int, str]]


def _advance(items: Derivations, turns: str, last_stretch: bool) -> Derivations:
    """The lightest derivations over ``turns`` more, by the role that came last; in the last stretch only the cheapest goal.

    A turn is written as its role's initial, ``x`` for any other role: upper case if
    truncated, a digit if it has to go.
    """
    agenda = [(cost, audit, 0, last) for last, (cost, audit) in items.items()]
    heapify(agenda)
    final, reached = set(), {}
    while agenda:
        cost, audit, at, last = heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        following = [role for role in FOLLOWS[last] if role in ROLES]
        if at == len(turns):
            reached[last] = cost, audit
            if last_stretch and last in GOALS:
                return {last: (cost, audit)}
        else:
            turn = turns[at]
            heappush(agenda, (cost + DELETE, audit + "D", at + 1, last))
            if not turn.isdigit():
                extra = TRUNCATED if turn.isupper() else 0
                if turn.lower() in FOLLOWS[last]:
                    heappush(agenda, (cost + KEEP + extra, audit + "K", at + 1, turn.lower()))
                for role in following:
                    heappush(agenda, (cost + REROLE + extra, audit + "R", at + 1, role))
        for role in following:
            heappush(agenda, (cost + INSERT, audit + "I", at, role))
    return reached


@lru_cache(maxsize=10_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits (initials of Keep, Rerole, Delete, Insert) of the cheapest repair; the first in ASCII order of several."""
    items, spent, settled = {"": (0, "")}, 0, []
    for start in range(0, len(turns) or 1, STRETCH):
        items = _advance(items, turns[start:start + STRETCH], start + STRETCH >= len(turns))
        least, common = min(cost for cost, _ in items.values()), os.path.commonprefix([a for _, a in items.values()])
        spent += least
        settled.append(common)
        items = {last: (cost - least, audit[len(common):]) for last, (cost, audit) in items.items()}
    return spent, "".join(settled)


def repaired_turns(turns: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """For every turn of the repaired conversation its place in ``turns``, if it was there, and its role, if that is new."""
    places, roles, at, last = [], [], 0, ""
    for edit in audit:
        if edit != "D":
            last = turns[at].lower() if edit == "K" else next(r for r in FOLLOWS[last] if r in ROLES)
            places.append(None if edit == "I" else at)
            roles.append(None if edit == "K" else ROLES[last])
        at += edit != "I"
    return places, roles


def _plans(conversations: pa.Array) -> pa.Array:
    """Repairs of conversations given as lists of ``(number of the first turn, letters)``."""
    rows = []
    for pieces in conversations.to_pylist():
        letters = "".join(p["letters"] for p in pieces)
        numbers = [p["first"] + i for p in pieces for i in range(len(p["letters"]))]
        initials = letters.lower().translate(str.maketrans("0123", "suax"))
        cost, audit = cheapest_repair(letters)
        places, roles = repaired_turns(letters, audit)
        rows.append({"illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)), "cost": cost,
                     "audit": audit, "turns": [{"_number": None if p is None else numbers[p], "new_role": r}
                                               for p, r in zip(places, roles, strict=True)]})
    turn = pa.struct([("_number", pa.int64()), ("new_role", pa.string())])
    return pa.array(rows, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                                     ("turns", pa.list_(turn))]))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation and how it was repaired, and the turns of the repaired ones.

    The first table has ``conv_id``; ``gaps``, the numbers missing among its turns;
    how many turns are ``blank``, ``duplicate`` (role and text came before) or else
    ``truncated`` (no closing mark at the end); ``illegal``, the neighbours whose
    roles can't follow each other; and the ``cost`` and edits (``audit``) of the
    repair. Blank and duplicate turns have to go. The second has ``conv_id``,
    ``position`` from 0, ``role`` and ``text``.

    Turns are taken by ``turn``, nulls first, then by role and text. Null roles and
    texts are empty ones. Rows without a ``conv_id`` form one conversation. A
    conversation of which nothing is left has no row in the second table.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    ordered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_number", F.monotonically_increasing_id()), "turns")

    said, initial = F.btrim("text", F.lit(BLANKS)), F.substring("role", 1, 1)
    small = ordered.select("conv_id", "turn", "_number", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("letter"),
                           (said == "").alias("empty"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("open"),
                           F.xxhash64("role", "text").alias("_k1"), F.hash("text", "role").alias("_k2"))
    first = small.groupBy("conv_id", "_k1", "_k2").agg(F.min("_number").alias("_number")).select("_number", F.lit(True).alias("new"))
    fault = F.when(F.col("empty"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("open"), "truncated")
    judged = small.join(first, "_number", "left").withColumn("fault", fault).withColumn(
        "letter", F.when(F.col("fault").isin("blank", "duplicate"), F.translate("letter", "suax", "0123"))
        .when(F.col("fault") == "truncated", F.upper("letter")).otherwise(F.col("letter")))

    faults = ("blank", "duplicate", "truncated")
    inside = F.sort_array(F.collect_list(F.struct("_number", "letter")))
    pieces = judged.groupBy("conv_id", F.shiftright("_number", PIECE_BITS)).agg(
        F.array_join(F.transform(inside, lambda t: t["letter"]), "").alias("letters"), F.min("_number").alias("first"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in faults])
    plan = F.arrow_udf(_plans, "illegal long, cost long, audit string, turns array<struct<_number: long, new_role: string>>")
    plans = stored(pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "letters"))).alias("pieces"),
                                                 *[F.sum(f).alias(f) for f in faults])
                   .select("conv_id", *faults, plan("pieces").alias("plan")).select("conv_id", *faults, "plan.*"), "repairs")

    gaps = small.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = plans.join(gaps.withColumnRenamed("conv_id", "_of"), F.col("conv_id").eqNullSafe(F.col("_of"))).select(
        "conv_id", F.col("gaps").cast("long").alias("gaps"), *faults, "illegal", "cost", "audit")
    edited = plans.select("conv_id", F.posexplode("turns").alias("position", "t")).select("conv_id", "position", "t.*")
    repaired = edited.join(ordered.select("_number", "role", "text"), "_number", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its lines ``role:text`` in the order of ``position``, joined by newlines.

    A task reads its turns in order and keeps one running digest, however long a conversation is.
    """
    ordered = (turns.select("conv_id", "position", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "position"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = ids = None
        for batch in batches:
            done = []
            for new, line in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                if state is None or new != key:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = new, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_buffer())
            yield table(done, batch.column(0).type)
            ids = batch.column(0).type
        if state is not None:
            yield table([(key, state.hexdigest())], ids)

    def table(rows: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], ids), pa.array([r[1] for r in rows], pa.string())],
                                          ["conv_id", "sha256"])

    return ordered.mapInArrow(digest, ordered.select("conv_id", F.lit("").alias("sha256")).schema)
