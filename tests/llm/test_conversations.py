"""Conversation repair against a search through all short edit sequences, and on odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from martlet.llm import conversations
from martlet.llm.conversations import cheapest_repair, conversation_digests, repair_conversations, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")


def _by_rounds(turns: str) -> tuple[int, str]:
    """The cheapest repair by relaxing all costs until nothing changes, without an order of search."""
    best = {(0, ""): (0, "", "")}  # (turns done, roles so far only as their last) -> cost, audit, roles
    while True:
        new = dict(best)
        for (at, last), (cost, audit, roles) in best.items():
            steps = [(3, "I", at, r) for r in "ua"]
            if at < len(turns):
                t = turns[at]
                steps.append((4, "D", at + 1, ""))
                if not t.isdigit():
                    extra = 3 * t.isupper()
                    steps += [(extra, "K", at + 1, t.lower()), *((3 + extra, "R", at + 1, r) for r in "ua")]
            for price, edit, to, role in steps:
                made = roles + role
                # A prefix of a sound conversation becomes one with at most a pair more.
                if not any(SOUND.fullmatch(made + end) for end in ("", "a", "ua")):
                    continue
                key, value = (to, made[-1:]), (cost + price, audit + edit, made)
                if key not in new or value < new[key]:
                    new[key] = value
        if new == best:
            return min(v[:2] for (at, last), v in best.items() if at == len(turns) and last in ("", "a"))
        best = new


def test_cheapest_repairs_of_all_short_and_many_longer_conversations(monkeypatch):
    rng = random.Random(2)
    short = ["".join(t) for n in range(4) for t in itertools.product("suaxUA0", repeat=n)]
    longer = ["".join(rng.choices("uuaaasxUAS01", k=rng.randint(4, 14))) for _ in range(150)]
    for stretch in (512, 3):
        monkeypatch.setattr(conversations, "STRETCH", stretch)
        cheapest_repair.cache_clear()
        for turns in short + longer:
            cost, audit = cheapest_repair(turns)
            assert (cost, audit) == _by_rounds(turns), turns
            places, roles = repaired_turns(turns, audit)
            made = "".join(r[0] if r else turns[p].lower() for p, r in zip(places, roles, strict=True))
            assert SOUND.fullmatch(made) and len(audit) - audit.count("I") == len(turns)
    cheapest_repair.cache_clear()


# Made-up chat turns: a sound conversation, one with every fault, nulls, ties, rows without an id.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 5, "user", "Same question?"), (2, 2, "user", "Same question?"), (2, 3, "assistant", " \n"), (2, 9, "assistant", "cut off"),
    (3, None, "assistant", None), (3, None, None, "Who speaks?"),
    (4, 1, "assistant", "b."), (4, 1, "assistant", "a."), (4, 1, "assistant", "a."),
    (None, 1, "user", "Without an id."), (None, 2, "assistant", "Neither."),
]


@pytest.mark.parametrize("bits", [1, 16])
def test_reports_and_repaired_turns(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", bits)
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(4)
    report, repaired = repair_conversations(rows)
    assert {r["conv_id"]: tuple(r)[1:] for r in report.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        # In order: question, blank, question again, cut off. Two have to go; the rest is a pair.
        2: (4, 1, 1, 1, 0, 11, "KDDK"),
        3: (0, 1, 0, 0, 1, 8, "DD"),
        4: (0, 0, 1, 0, 2, 7, "RDK"),
        None: (0, 0, 0, 0, 0, 0, "KK")}
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: (r["conv_id"] or 0, r["position"])):
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts[2] == ["user:Same question?", "assistant:cut off"]
    assert texts[4] == ["user:a.", "assistant:b."] and 3 not in texts
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and repaired.count() == 0 and conversation_digests(repaired).count() == 0
