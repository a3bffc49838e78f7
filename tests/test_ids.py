"""Packed customer ids: restored whole and equal only for equal texts."""

from __future__ import annotations

from martlet.functions.ids import packed, unpacked


def test_every_text_is_restored(spark):
    digits = "0123456789abcdef" * 4
    texts = [None, "", "7", "a" * 31, "a" * 32, "a" * 33, "a\0", digits, digits.upper(), digits[1:], digits + "0", "é" * 32, "é" * 16,
             "g" * 64, bytes.fromhex("61" * 32).decode(), "61" * 32]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", packed("t").alias("p"), unpacked(packed("t")).alias("back")).collect()
    assert [r["back"] for r in rows] == texts
    assert len({bytes(r["p"]) for r in rows if r["p"] is not None}) == len(set(texts) - {None})
    assert next(len(r["p"]) for r in rows if r["t"] == digits) == 32
