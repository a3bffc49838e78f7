"""Quality rules on repetition: how much of a text lies in passages that it has already.

Rolling hashes give every run of 3, 5, 10 and 20 words a number, whatever its
length in characters, and the runs found more than once in a text mark their words.
Lines are compared in the same way. The share of characters marked tells text
that goes round in circles from text that quotes itself now and then.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.frames import read
from martlet.llm.text_bytes import IS_CHAR, text_chunks, word_bounds

#: Words in a run, and the largest share in percent of a text's characters that repeated runs may hold.
#: A clean short text may open and close with one line, which alone can hold over 40 percent of it.
MAX_REPEATED = {5: 50, 10: 45, 20: 40}
#: The same for characters in lines found more than once.
MAX_REPEATED_LINES = 45
#: Words in the runs of the basic rule, and the largest share in percent of a text's words in repeated ones.
BASE_RUN, MAX_REPEATED_WORDS = 3, 50
MIN_WORDS = 50

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTES = np.random.default_rng(13).integers(0, 1 << 64, 256, np.uint64)
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "text_chars", "dup_line_chars",
           *(f"dup_{n}_chars" for n in MAX_REPEATED)]


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * _MIX
    return value ^ (value >> np.uint64(29))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for the bytes of each range, the same wherever they stand."""
    powers = np.full(len(data) + 1, _BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * powers[:-1]))
    return _mixed((sums[ends] - sums[starts]) * powers[len(data) - starts] + (ends - starts).astype(np.uint64))


def _repeats(value: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose value its owner has more than once, and the same less one for each such value."""
    key = _mixed(value) + owner.astype(np.uint64) * _BASE
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    return order[np.append(same, False) | np.append(False, same)[:len(order)]], order[1:][same]


def _measured(text: pa.Array) -> pa.Array:
    done = []
    for bounds, data in text_chunks(text):
        rows = len(bounds) - 1
        chars = np.append(0, np.cumsum(IS_CHAR[data]))
        starts, ends = word_bounds(bounds, data)
        first = np.searchsorted(starts, bounds)
        owner = np.repeat(np.arange(rows), np.diff(first))
        size = chars[ends] - chars[starts]

        def total(values: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.bincount(at, values, rows).astype(np.int64)

        counts = {"n_words": np.diff(first), "word_chars": total(size, owner), "text_chars": np.diff(chars[bounds]),
                  "n_symbols": np.diff(np.append(0, np.cumsum(_IS_SYMBOL[data]))[bounds])}

        edges = np.unique(np.concatenate([bounds, np.flatnonzero(data == 10) + 1]))
        # A line ends before its newline or with its text.
        opens, closes = edges[:-1], edges[1:] - (data[edges[1:] - 1] == 10)
        wordy = np.searchsorted(starts, closes) > np.searchsorted(starts, opens)
        opens, closes = opens[wordy], closes[wordy]
        of = np.searchsorted(bounds, opens, "right") - 1
        found, later = _repeats(_hashes(data, opens, closes), of)
        counts["n_dup_lines"] = np.bincount(of[later], minlength=rows)
        counts["dup_line_chars"] = total((chars[closes] - chars[opens])[found], of[found])

        words = _hashes(data, starts, ends)
        run, n = words, 1
        for longer in (BASE_RUN, *MAX_REPEATED):
            while n < longer:  # roll on by one word
                run = run[:-1] * _BASE + words[n:] if len(words) > n else words[:0]
                n += 1
            inside = np.flatnonzero(owner[:len(run)] == owner[n - 1:][:len(run)])
            repeated = inside[_repeats(run[inside], owner[inside])[0]]
            cover = np.zeros(len(words) + 1, np.int64)
            cover[repeated] += 1
            cover[repeated + n] -= 1
            covered = np.cumsum(cover[:-1]) > 0
            if longer == BASE_RUN:
                counts["n_repeat_words"] = np.bincount(owner[covered], minlength=rows)
            else:
                counts[f"dup_{n}_chars"] = total(size[covered], owner[covered])
        done.append(pa.StructArray.from_arrays([pa.array(counts[c], pa.int64()) for c in _COUNTS], _COUNTS))
    return pa.concat_arrays(done)


def repetition_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and, in place of columns of those names, what the rules are judged on.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters that
    markup and tables use), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in runs of three found more than once),
    ``text_chars``, ``dup_line_chars`` (characters of lines found more than once) and
    ``dup_N_chars`` (those of words in repeated runs of N). A null text has none.
    """
    measured = F.arrow_udf(_measured, ", ".join(f"{c} long" for c in _COUNTS))
    rest = [c for c in docs.columns if c not in _COUNTS]
    return docs.withColumn("_counts", measured(F.col(text).cast("string"))).select(*rest, "_counts.*")


def judge_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """:func:`repetition_counts` and two verdicts, ``base_failed`` and ``kept``.

    The basic rule fails texts of under 50 words and those with over half their
    words in repeated runs of three. ``kept`` are texts that pass it and stay within
    every limit on the characters in repeated runs and lines. Repeated rows are
    judged alike.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_WORDS * F.col("n_words"))
    fine = 100 * F.col("dup_line_chars") <= MAX_REPEATED_LINES * F.col("text_chars")
    for n, most in MAX_REPEATED.items():
        fine &= 100 * F.col(f"dup_{n}_chars") <= most * F.col("word_chars")
    return repetition_counts(docs, text).withColumns({"base_failed": base, "kept": ~base & fine})


def documents_by_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of the repetition rules for every row of ``documents``."""
    return judge_repetition(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
