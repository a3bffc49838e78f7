"""Pack tokenized documents into as few fixed-length sequences as possible.

Packing needs only how many pieces there are of each length, so Spark counts
the lengths and the driver plans on that table, which has one row per possible
length however large the corpus is. The plan is made by bin completion: take the
longest piece left and enumerate the undominated ways to fill the rest of its
sequence. The best fit each time makes the first plan. Branch and bound then looks
for a plan with fewer sequences and drops branches that have wasted too much, until
a lower bound shows that there is none. The pieces look up their places by their
rank among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlet.llm.frames import read, saved

#: Fillings compared around one piece for the best fit.
MAX_TRIES = 2000
#: Branches searched for a plan with fewer sequences, and fillings compared in each: a few seconds at most.
MAX_BRANCHES, BRANCH_TRIES = 2000, 100
#: Pieces ranked by one task at a time: rows of a block, in the order in which they were written.
BLOCK_BITS = 16
# The faster encoder fails on runs of white space of about a million characters.
_LONG_BLANK = re.compile(r"\s{50000}")


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, as a faster encoder that gives the same ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    # Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@cache
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """A function from text to the ids of the ``tokenizers`` JSON file at ``path``, loaded once a process.

    Texts that hold one of the file's special tokens or a huge run of white space
    go through ``tokenizers`` itself, all others through the faster encoder.
    """
    fast, plain = load_tokenizer(path), Tokenizer.from_file(path)
    special = [token.content for token in plain.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(token in text for token in special) or len(text) >= 50_000 and _LONG_BLANK.search(text):
            return plain.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, doc_id: str = "doc_id",
                     text: str = "text", with_ids: bool = False) -> DataFrame:
    """Token sequences of all ``docs``, each closed by ``end_id``; only those over ``size`` are cut.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers) and, if asked for, ``input_ids``. The first piece of a cut
    document takes what doesn't fill whole pieces. A null text is an empty one.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["input_ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            rows = []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(value.as_py() or ""), end_id], "<u4")
                first = len(ids) % size or size
                for piece, end in enumerate(range(first, len(ids) + 1, size)):
                    start = max(0, end - size) if piece else 0
                    part = ids[start:end]
                    rows.append((key, piece, start, len(part), zlib.crc32(part), *[part.astype(np.int32)] * with_ids))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)], names)

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    return source.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
                             + ", input_ids array<int>" * with_ids)


def _fillings(room: int, lengths: np.ndarray, counts: np.ndarray, tries: int) -> Iterator[tuple[int, list[int]]]:
    """Waste and positions in ``lengths`` (descending) of the undominated ways to fill ``room``, among the first ``tries``.

    Depth first, longest piece first, so the best fit comes first. A filling is
    dominated if it leaves room for a piece still at hand, or for a longer one in
    place of one of its own.
    """
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
    smallest, judged = int(lengths[-1]), 0
    while stack and judged < tries:
        at, left, taken = stack.pop()
        at = max(at, int(np.searchsorted(-lengths, -left)))
        while at < len(lengths) and taken.count(at) >= counts[at]:
            at += 1
        if at >= len(lengths) or left < smallest:
            judged += 1
            if judged == 1 or not any(place and lengths[place - 1] - lengths[place] <= left and taken.count(place - 1) < counts[place - 1]
                       for place in taken):
                yield left, list(taken)
            continue
        # Without this length, the rest must do with shorter ones.
        if at + 1 < len(lengths):
            stack.append((at + 1, left, taken))
        stack.append((at, left - int(lengths[at]), (*taken, at)))


#: Positions of lengths that fill a sequence, how often each, and how many sequences are filled so.
Step = tuple[np.ndarray, np.ndarray, int]


def _options(size: int, lengths: np.ndarray, counts: np.ndarray, waste: int, best_fit: bool = False) -> Iterator[tuple[int, Step]]:
    """Waste and step of the fillings around the longest piece left, the least waste first; at most ``waste`` each.

    For the ``best_fit`` alone, the first filling without waste ends the search.
    """
    top = int(np.flatnonzero(counts)[0])
    left = counts.copy()
    left[top] -= 1
    have = np.flatnonzero(left)
    found, room = [(size - int(lengths[top]), [])], size - int(lengths[top])
    if len(have) and lengths[have[-1]] <= room:
        found = []
        for filling in _fillings(room, lengths[have], left[have], MAX_TRIES if best_fit else BRANCH_TRIES):
            found.append(filling)
            if best_fit and not filling[0]:
                break
    for wasted, rest in sorted(found, key=lambda f: f[0]):
        places, each = np.unique([top, *have[rest]], return_counts=True)
        if wasted <= waste:
            yield wasted, (places, each, int((counts[places] // each).min()))


def fewest_sequences(lengths: np.ndarray, counts: np.ndarray, size: int) -> int:
    """A number of sequences below which no packing can go: by tokens, and by pieces that can't share a sequence."""
    total = np.cumsum(lengths * counts)
    number = np.cumsum(counts)
    half = int(np.searchsorted(-lengths, -(size // 2)))  # the lengths before it are over half a sequence
    most = -(-int(total[-1]) // size)
    for least in [0, *lengths[half:].tolist()]:
        # Pieces over size - least stay alone among pieces of at least that length.
        alone = int(np.searchsorted(-lengths, -(size - least)))
        alone = min(alone, half)
        end = int(np.searchsorted(-lengths, -least, "right")) if least else len(lengths)
        large = int(number[half - 1]) if half else 0
        between = int(total[half - 1] if half else 0) - int(total[alone - 1] if alone else 0)
        room = (large - int(number[alone - 1] if alone else 0)) * size - between
        small = int(total[end - 1] if end else 0) - int(total[half - 1] if half else 0)
        most = max(most, large + max(0, -(-(small - room) // size)))
    return most


def _searched(lengths: np.ndarray, counts: np.ndarray, size: int, most: int) -> list[Step] | None:
    """Steps that need at most ``most`` sequences, by branching over fillings; None if none were found.

    A branch ends as soon as its sequences have wasted more than ``most`` can afford.
    """
    spare = most * size - int(lengths @ counts)
    tried: dict[bytes, int] = {}

    def branches(left: np.ndarray, waste: int) -> Iterator[tuple[np.ndarray, int, Step]]:
        for wasted, (places, each, repeats) in _options(size, lengths, left, waste):
            for times in dict.fromkeys((repeats, 1)):
                rest = left.copy()
                rest[places] -= times * each
                if wasted * times <= waste and tried.get(rest.tobytes(), -1) < waste - wasted * times:
                    tried[rest.tobytes()] = waste - wasted * times
                    yield rest, waste - wasted * times, (places, each, times)

    open_branches, steps = [branches(counts, spare)], []
    while open_branches and len(tried) < MAX_BRANCHES:
        found = next(open_branches[-1], None)
        if found is None:
            open_branches.pop()
            steps = steps[:-1]
            continue
        rest, waste, step = found
        steps.append(step)
        if not rest.any():
            return steps
        open_branches.append(branches(rest, waste))
    return None


def plan_sequences(histogram: dict[int, int], size: int) -> np.ndarray:
    """Where the pieces of each length go: rows ``(length, first rank, repeats, per sequence, sequence, offset)``.

    A row says that from ``first rank`` on, the pieces of ``length`` fill
    ``repeats`` sequences numbered from ``sequence``, ``per sequence`` in each,
    side by side from ``offset``.

    The best fit for one piece after the other is the first plan. While it has more
    sequences than :func:`fewest_sequences`, a search looks for one with fewer; it
    gives up after ``MAX_BRANCHES`` branches and keeps the best plan so far.
    """
    lengths = np.array(sorted((n for n, c in histogram.items() if c), reverse=True), np.int64)
    counts = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    steps, left = [], counts.copy()
    while left.any():
        _, step = next(_options(size, lengths, left, size, best_fit=True))
        steps.append(step)
        left[step[0]] -= step[1] * step[2]
    while steps and (number := sum(times for *_, times in steps)) > fewest_sequences(lengths, counts, size):
        fewer = _searched(lengths, counts, size, number - 1)
        if fewer is None:
            break
        steps = fewer
    used, plan, sequence = np.zeros(len(lengths), np.int64), [], 0
    for places, each, times in steps:
        offset = 0
        for place, k in zip(places.tolist(), each.tolist(), strict=True):
            plan.append((int(lengths[place]), int(used[place]), times, k, sequence, offset))
            used[place] += times * k
            offset += int(lengths[place]) * k
        sequence += times
    return np.array(plan, np.int64).reshape(-1, 6)


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` (column ``length``, 1 to ``size``) its ``sequence_id`` and ``offset``.

    Sequences are gapless from offset 0. All other columns are kept.
    """
    written = saved(pieces.withColumn("_at", F.monotonically_increasing_id()))
    block = F.shiftright("_at", BLOCK_BITS)
    counted = written.groupBy("length", block.alias("_block")).agg(F.count("*").alias("_count"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = counted.withColumn("_first", F.coalesce(F.sum("_count").over(before), F.lit(0))).drop("_count")
    total = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    plan = plan_sequences(total, size)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    width = len(written.columns) - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            row = plan[np.searchsorted(key, length << 48 | rank, "right") - 1]
            sequence, k = np.divmod(rank - row[:, 1], row[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], pa.array(row[:, 4] + sequence), pa.array(row[:, 5] + k * length)],
                [*batch.schema.names[:width], "sequence_id", "offset"])

    inside = Window.partitionBy("length", "_block").orderBy("_at")
    ranked = (written.withColumn("_block", block)
              .withColumn("_inside", F.row_number().over(inside) - 1)
              .join(first.withColumnsRenamed({"length": "_length", "_block": "_b"}),
                    (F.col("length") == F.col("_length")) & (F.col("_block") == F.col("_b")))
              .select(*written.columns[:width], (F.col("_first") + F.col("_inside")).alias("_rank")))
    schema = written.drop("_at").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return ranked.mapInArrow(place, schema.schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens, by the tokenizer in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(tokenized_pieces(read(spark, data_dir, "documents"), tokenizer))
