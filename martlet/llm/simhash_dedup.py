"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Every fingerprint gets a table of its Hamming distances to fixed reference
fingerprints (pivots). By the triangle inequality two fingerprints can't be
closer than the largest difference between their tables, so most pairs are
discarded without being compared; the survivors are verified.

Only fingerprints that agree on a whole band of bits meet: of ``max_bits + 1``
bands, differing bits can touch all but one. A band value that gathers many
fingerprints is divided by the same rule on its remaining bits until its groups
are small, so no task gets an unbounded group and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.frames import group_bounds, local_roots, read, saved, whole_groups

#: Fingerprints that a group may hold before it is divided by further bits.
LARGE_GROUP = 1024
#: Reference fingerprints; their number only changes how many pairs are verified.
PIVOTS = np.random.default_rng(11).integers(0, 2**64, 12, dtype=np.uint64)
_TEXT_CHUNK = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number; 0 without words.

    Words are what ASCII white space separates, with A-Z lower-cased. Texts
    shorter than a shingle count as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(words_per_shingle, len(words)) - 1:]
    ones, shingles = np.zeros(64, np.int64), len(ends)
    for at in range(0, shingles, _TEXT_CHUNK):
        hashes = np.array([digest(line[a:b], seed) for a, b in
                           zip(starts[at:at + _TEXT_CHUNK], ends[at:at + _TEXT_CHUNK], strict=False)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(doc_id, text_hash, code)``: one SimHash for every row of ``docs``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes, pa.int64())],
                                             ["doc_id", "text_hash", "code"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       F.col(text).cast("string").alias("text")
                       ).mapInArrow(compute, "doc_id long, text_hash long, code long")


def _bands(free: list[int], count: int) -> list[list[int]]:
    """The ``free`` bit positions dealt to ``count`` bands of almost equal width."""
    return [free[i * len(free) // count:(i + 1) * len(free) // count] for i in range(count)]


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def _groups(codes: DataFrame, max_bits: int) -> DataFrame:
    """``(key, code)``: groups in which every pair within ``max_bits`` meets at least once."""
    done = None
    # A path names the bands on which a group agrees; its mask covers their bits.
    level = {"": (0, list(range(64)))}
    now = codes.select("code", F.lit("").alias("path"), F.lit(0).cast("long").alias("mask"))
    while True:
        options, deeper = [], {}
        for path, (mask, free) in level.items():
            for i, band in enumerate(_bands(free, max_bits + 1)):
                rest = [b for b in free if b not in band]
                fixed = _mask([b for b in range(64) if b not in rest])
                deeper[f"{path}{i}."] = (fixed, rest)
                options.append((path, f"{path}{i}.", fixed))
        table = codes.sparkSession.createDataFrame(options, "path string, next string, fixed long")
        now = (now.select("code", "path").join(F.broadcast(table), "path")
               .select("code", F.col("next").alias("path"), F.col("fixed").alias("mask"))
               .withColumn("key", F.xxhash64("path", F.col("code").bitwiseAND(F.col("mask")))))
        sizes = now.groupBy("key").count()
        large = saved(sizes.where(F.col("count") > LARGE_GROUP).select("key"))
        last = min(len(free) for _, free in deeper.values()) <= max_bits + 1
        if last or large.isEmpty():
            part = now.select("key", "code")
            return part if done is None else done.unionByName(part)
        part = now.join(large, "key", "left_anti").select("key", "code")
        done = part if done is None else done.unionByName(part)
        now = saved(now.join(large, "key", "left_semi"))
        level = deeper


def _near(codes: np.ndarray, table: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes within ``max_bits`` of each other, directly or through others."""
    a, b, left = [], [], np.arange(len(codes))
    while len(left) > 1:
        # Walk one component: what is found near a member needn't be found again.
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = left[np.abs(table[left] - table[at]).max(axis=1) <= max_bits]
            close = close[np.bitwise_count(codes[close] ^ codes[at]) <= max_bits]
            if len(close):
                a.append(np.full(len(close), at))
                b.append(close)
                reached += close.tolist()
                left = np.setdiff1d(left, close, assume_unique=True)
    return (np.concatenate(a), np.concatenate(b)) if a else (left[:0], left[:0])


def link_fingerprints(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(node, root)`` links that connect all 64-bit numbers in column ``code`` within ``max_bits`` bits."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            keys, code = table.column("key").to_numpy(), table.column("code").to_numpy().view(np.uint64)
            distance = np.bitwise_count(code[:, None] ^ PIVOTS).astype(np.int8)
            bounds = group_bounds(keys)
            size = np.diff(bounds)
            found = []
            # Small groups: the n-th next row of every group at once.
            small = np.repeat(size <= 32, size)
            end = np.repeat(bounds[1:], size)
            row = np.flatnonzero(small)
            for step in range(1, 32):
                row = row[row + step < end[row]]
                if not len(row):
                    break
                close = row[np.abs(distance[row] - distance[row + step]).max(axis=1) <= max_bits]
                close = close[np.bitwise_count(code[close] ^ code[close + step]) <= max_bits]
                found.append((close, close + step))
            for start, stop in zip(bounds[:-1][size > 32], bounds[1:][size > 32], strict=True):
                a, b = _near(code[start:stop], distance[start:stop], max_bits)
                found.append((a + start, b + start))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (row, row)
            if len(a):
                root = local_roots(len(code), a, b)
                has = np.flatnonzero(root != np.arange(len(code)))
                yield pa.RecordBatch.from_arrays([pa.array(code[has].view(np.int64)),
                                                  pa.array(code[root[has]].view(np.int64))], ["node", "root"])

    groups = _groups(codes.select("code").distinct(), max_bits)
    return (groups.repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "node long, root long").distinct())


def _grouped(docs: DataFrame, words_per_shingle: int, max_bits: int, doc_id: str, text: str) -> DataFrame:
    """The fingerprints of ``docs`` with ``root``, a fingerprint that names the group, and its ``component_id``."""
    coded = saved(fingerprints(docs, words_per_shingle, doc_id, text))
    codes = saved(coded.groupBy("code").agg(F.min("doc_id").alias("least")))
    joined = connected_components(link_fingerprints(codes, max_bits), "node", "root")
    rooted = codes.join(joined, F.col("code") == F.col("node"), "left").select(
        "code", "least", F.coalesce("component", "code").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return coded.join(rooted.join(named, "root").select("code", "root", "component_id"), "code")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case hex
    digits) and ``component_id`` (smallest ``doc_id`` reachable, itself
    included). Null, empty and blank texts have fingerprint zero and link like
    any other. Rows that share a ``doc_id`` link like separate documents; a null
    ``doc_id`` never names a component unless all ids in it are null. Other
    columns are ignored.
    """
    return _grouped(docs, words_per_shingle, max_bits, doc_id, text).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id.

    Of rows with equal ids and texts one stays; a row without an id stays only if
    no row of its group has one.
    """
    grouped = _grouped(docs, words_per_shingle, max_bits, doc_id, text)
    kept = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("_kept"))
    kept = kept.select(F.col("_kept.doc_id").alias("_kept_id"), F.col("_kept.text_hash").alias("_kept_hash"))
    return (docs.withColumn("_hash", F.xxhash64(text))
            .join(kept, F.col(doc_id).eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash")))
            .dropDuplicates(["_kept_id", "_hash"]).select(*docs.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of all ``documents``: three-word shingles, three differing bits."""
    return near_duplicates(read(spark, data_dir, "documents"))
