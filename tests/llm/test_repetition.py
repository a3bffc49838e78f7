"""Repetition rules against a plain version that compares words and lines as text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from martlet.llm import text_bytes
from martlet.llm.repetition import _measured, judge_repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[str | None]:
    """Made up for the test: prose of few and of many words, repeated lines and passages, tables, odd white space."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß日", k=rng.randint(1, 9))) for _ in range(400)]
    prose = ["\n".join(" ".join(rng.choices(words[:size], k=rng.randint(0, 25))) for _ in range(8))
             for size in (3, 20, 400, 400, 400)]
    passage = " ".join(words[:60])
    return [*prose, f"{passage}\n{passage}", f"{passage} x {passage}", f"{passage}\n{' '.join(words[100:300])}",
            "a | b | c\n" * 30, "\n\n \n\t\n", "one", "", None, " lead\n lead\nlead", "x y x y\x0bz", passage * 400]


def plain_version(text: str | None) -> dict:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]

    def covered(n: int) -> list[str]:
        runs = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        often, inside = Counter(runs), set()
        for i, run in enumerate(runs):
            if often[run] > 1:
                inside |= set(range(i, i + n))
        return [words[i] for i in inside]

    often = Counter(lines)
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": len(lines) - len(often), "n_repeat_words": len(covered(3)), "text_chars": len(text),
            "dup_line_chars": sum(len(x) for x in lines if often[x] > 1),
            **{f"dup_{n}_chars": sum(map(len, covered(n))) for n in (5, 10, 20)}}


@pytest.mark.parametrize("chunk", [1, 500, 1 << 21])
def test_counts_match_a_plain_version(monkeypatch, chunk):
    monkeypatch.setattr(text_bytes.text_chunks, "__defaults__", (chunk,))
    assert _measured(pa.array(texts())).to_pylist() == [plain_version(t) for t in texts()]


def test_verdicts(spark):
    rows = [(i, t, True) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None)], "doc_id long, text string, kept boolean")
    got = judge_repetition(docs.repartition(3)).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        want = plain_version(r["text"])
        failed = want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"]
        kept = (not failed and want["dup_line_chars"] <= 0.45 * want["text_chars"] and all(
            want[f"dup_{n}_chars"] <= most * want["word_chars"] for n, most in ((5, 0.5), (10, 0.45), (20, 0.4))))
        assert (r["base_failed"], r["kept"]) == (failed, kept)
    assert {r["kept"] for r in got} == {True, False}
    assert judge_repetition(docs.limit(0)).count() == 0


def test_a_passage_repeated_among_long_words_is_not_kept(spark):
    # Made-up text: the repeated passage holds under half of the words and over half of the characters.
    passage = " ".join(f"extraordinarily{i}" for i in range(25))
    text = f"{passage} {' '.join(str(i) for i in range(60))} {passage}"
    row = judge_repetition(spark.createDataFrame([(text,)], "text string")).first()
    assert not row["base_failed"] and not row["kept"]
