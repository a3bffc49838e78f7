"""Turn documents into fill-in-the-middle examples, and back.

Two cuts divide a text into prefix, middle and suffix, and the middle moves to the
end behind marker strings. All texts of a batch are moved at once: every part of a
text adds its displacement to a difference array at its first byte and takes it
back behind its last, so that the running sum tells each byte its place in the
output. The texts are scattered there; reading the output at the same places
restores them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.frames import read
from martlet.llm.text_bytes import IS_CHAR, count_between, text_array, text_chunks, word_bounds

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: ``psm``: prefix, suffix, middle; ``spm``: suffix, prefix, middle; ``plain``: the text as it is.
FORMS = ("plain", "psm", "spm")
_MARK = np.array([list(m.encode()) for m in (PREFIX, SUFFIX, MIDDLE)], np.uint8)
_WIDTH = _MARK.shape[1]


def _marks(begin: np.ndarray, parts: np.ndarray, form: np.ndarray) -> np.ndarray:
    """Where the three markers of each text lie in the output, which begins at ``begin``."""
    prefix, _, suffix = parts.T
    first = np.where(form == 1, prefix, suffix) + _WIDTH
    middle = prefix + suffix + 2 * _WIDTH
    return begin[:, None] + np.where(form[:, None] == 1, np.stack([0 * first, first, middle], 1),
                                     np.stack([first, 0 * first, middle], 1))


def _places(bounds: np.ndarray, parts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place in the output of every byte of the texts, bounds of the outputs, and the markers of the cut texts.

    ``parts`` holds the bytes of prefix, middle and suffix of each text.
    """
    cut = form > 0
    outer = bounds + np.append(0, np.cumsum(cut * 3 * _WIDTH))
    marks = _marks(outer[:-1][cut], parts[cut], form[cut])
    starts = bounds[:-1][cut][:, None] + np.append(np.zeros((cut.sum(), 1), np.int64), parts[cut].cumsum(1), axis=1)
    # Prefix, middle and suffix follow the markers of the same name.
    shift = marks[:, [0, 2, 1]] + _WIDTH - starts[:, :3]
    step = np.ones(int(bounds[-1]) + 1, np.int64)
    step[0] = 0
    np.add.at(step, starts[:, :3], shift)
    np.add.at(step, starts[:, 1:], -shift)
    # The texts behind a cut one move by its markers, also while parts of them move on their own.
    np.add.at(step, bounds[1:][~cut], -(outer - bounds)[:-1][~cut])
    np.add.at(step, bounds[:-1][~cut], (outer - bounds)[:-1][~cut])
    return np.cumsum(step, out=step)[:-1], outer, marks


def _cut(text: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Cut every text after ``first`` and ``second`` modulo its tokens plus one, and move its middle."""
    forms, draws, row, done = form.to_numpy(), np.stack([first.to_numpy(), second.to_numpy()], 1), 0, []
    for bounds, data in text_chunks(text):
        rows = slice(row, row := row + len(bounds) - 1)
        kind = forms[rows]
        starts, ends = word_bounds(bounds, data)
        before = np.searchsorted(starts, bounds)
        # A token ends with each word; white space behind the last word is one more.
        full = np.diff(bounds) > 0
        last = np.append(0, ends)[before[1:]]
        n = np.diff(before) + (full & (np.maximum(last, bounds[:-1]) < bounds[1:]))
        units = np.sort(draws[rows] % (n + 1)[:, None], axis=1)
        at = before[:-1, None] + units  # words before the cut
        cuts = np.where(units == 0, bounds[:-1, None], np.where(
            units == n[:, None], bounds[1:, None], np.append(0, ends)[np.minimum(at, len(ends))]))
        edges = np.concatenate([bounds[:-1, None], cuts, bounds[1:, None]], axis=1)
        chars = count_between(IS_CHAR[data], edges.ravel())
        place, outer, marks = _places(bounds, np.diff(edges, axis=1), kind)
        output = np.empty(outer[-1], np.uint8)
        output[place] = data
        output[marks[:, :, None] + np.arange(_WIDTH)] = _MARK
        plain = kind == 0
        done.append(pa.StructArray.from_arrays(
            [text_array(outer, output), pa.array(n), pa.array(chars[0::4], mask=plain), pa.array(chars[1::4], mask=plain)],
            ["output", "n", "prefix_chars", "middle_chars"]))
    return pa.concat_arrays(done)


def _restored(output: pa.Array, form: pa.Array) -> pa.Array:
    forms, row, done = form.to_numpy(), 0, []
    for outer, data in text_chunks(output):
        kind = forms[row:(row := row + len(outer) - 1)]
        cut = kind > 0
        window = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(_WIDTH, np.uint8)), _WIDTH)
        hits = np.flatnonzero(data == _MARK[0, 0]) if cut.any() else np.zeros(0, np.int64)
        which = (window[hits][:, None] == _MARK).all(2)
        hits, which = hits[which.any(1)], which[which.any(1)].argmax(1)
        owner = np.searchsorted(outer, hits, "right") - 1
        hits, which, owner = (x[cut[owner]] for x in (hits, which, owner))
        if not (np.bincount(owner * 3 + which, minlength=3 * len(cut)).reshape(-1, 3) == cut[:, None]).all():
            raise ValueError("a cut text must hold each marker once")
        prefix, suffix, middle = hits[np.lexsort((which, owner))].reshape(-1, 3).T
        end = outer[1:][cut]
        parts = np.zeros((len(cut), 3), np.int64)
        parts[cut, 0] = np.where(kind[cut] == 1, suffix, middle) - prefix - _WIDTH
        parts[cut, 1] = end - middle - _WIDTH
        parts[cut, 2] = np.where(kind[cut] == 1, middle, prefix) - suffix - _WIDTH
        bounds = outer - np.append(0, np.cumsum(cut * 3 * _WIDTH))
        done.append(text_array(bounds, data[_places(bounds, parts, kind)[0]]))
    return pa.concat_arrays(done)


def _code(form: Column | str) -> Column:
    return F.array_position(F.array(*map(F.lit, FORMS)), F.col(form) if isinstance(form, str) else form).cast("int") - 1


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` and, in place of columns of those names, the example made of each text.

    ``output`` is the text in ``form``; ``n`` counts its tokens, a token being a word
    with the white space before it; ``prefix_chars`` and ``middle_chars`` are null
    for plain texts. ``percent`` of the texts are cut, and of those ``suffix_first``
    percent put the suffix first. The draws depend on ``seed`` and ``doc_id`` alone,
    so rows with one id are drawn alike, as are all rows without one.

    Empty texts and texts that hold a marker stay plain. A null text counts as empty.
    """
    # Four independent draws of 32 bits each.
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    plain = (whole == "") | (draw[2] % 100 >= percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(whole, F.lit(mark))
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = F.arrow_udf(_cut, "output string, n long, prefix_chars long, middle_chars long")
    made = ["form", "output", "n", "prefix_chars", "middle_chars"]
    return (docs.withColumn("_form", form).withColumn("_made", cut(whole, _code("_form"), draw[0], draw[1]))
            .select(*[c for c in docs.columns if c not in made], F.col("_form").alias("form"), "_made.*"))


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from; an error if it lacks a marker of its form."""
    return F.arrow_udf(_restored, "string")(output, _code(form))


def middle_filling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of the example made of every row of ``documents``, and of the text restored from it."""
    made = fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return made.withColumn("restored", restored_text("output", "form")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
