"""Fill-in-the-middle examples against a plain version, text by text."""

from __future__ import annotations

import hashlib
import re

import pytest

from martlet.llm import text_bytes
from martlet.llm.fill_in_middle import fill_in_middle, restored_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made up for the test: blanks at either end, other white space than ASCII, markers, one word, a long text.
TEXTS = ["a b c", " lead", "tail ", "  ", "\n", "é ü ñ  x\t\n", "has <S> inside", "<P", "<", "S> <M", "one", "", None,
         "word " * 40_000, "日本 語\n\n" * 7, ">", "a<", " ".join("abcdefghij")]


def plain_version(doc_id, text, percent=50, suffix_first=80):
    text, digest = text or "", hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= percent:
        return "plain", text, n, None, None
    low, high = sorted(d % (n + 1) for d in draw[:2])
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if draw[3] % 100 < suffix_first:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", n, len(prefix), len(middle)
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", n, len(prefix), len(middle)


@pytest.mark.parametrize("chunk", [1, 100, 1 << 21])
@pytest.mark.parametrize("percent", [50, 100])
def test_examples_match_a_plain_version_and_restore(spark, monkeypatch, chunk, percent):
    monkeypatch.setattr(text_bytes.text_chunks, "__defaults__", (chunk,))
    rows = [(i, t, "kept", 7) for i, t in enumerate(TEXTS * 8)]
    rows += [rows[0], (None, "without an id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, score int").repartition(3)
    made = fill_in_middle(docs, percent=percent)
    assert made.columns == ["doc_id", "text", "score", "form", "output", "n", "prefix_chars", "middle_chars"]
    got = made.withColumn("restored", restored_text("output", "form")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[3:8] == plain_version(r["doc_id"], r["text"], percent)
        assert r["restored"] == (r["text"] or "")
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_empty_table_and_missing_markers(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(docs).count() == 0
    broken = spark.createDataFrame([("<P>no more markers", "psm")], "output string, form string")
    with pytest.raises(Exception, match="each marker once"):
        broken.select(restored_text("output", "form")).collect()
