"""Operators on documents, each against a plain version on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from martlet.llm import line_dedup, quality
from martlet.llm.decontamination import benchmark_passages, drop_contaminated, mark_contamination
from martlet.llm.line_dedup import BLANKS, drop_repeated_lines
from martlet.llm.packing import fewest_sequences, load_encoder, pack, plan_sequences, tokenized_pieces
from martlet.llm.quality import fit_quality, score_quality
from martlet.llm.sharding import assign_shards, read_shards, write_shards
from martlet.llm.simhash_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, score int, n_lines int, code int"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def _rows() -> list[tuple]:
    """Made-up documents: plain, repeated, near copies, null, empty, blank and very long; odd extra columns."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeÉé", k=4)) for _ in range(300)]
    texts = ["\n".join(" ".join(rng.choices(vocabulary, k=30)) for _ in range(4)) for _ in range(30)]
    texts += [f"  Shared LINE \t\n{t}\nlast\n" for t in texts[:12]]
    texts += [texts[0], texts[0], texts[1] + " more", None, "", " \n\t", "word", " ".join(vocabulary * 100)]
    rows = [(i, t, 1, None, 2) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "without id", None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


def _components(n: int, links: list[tuple[int, int]]) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_repeated_lines(docs):
    key = lambda line: line.translate(LOWER).strip(BLANKS)
    seen = defaultdict(set)
    for i, text, *_ in _rows():
        for line in (text or "").split("\n"):
            seen[key(line)].add(i)
    want = Counter()
    for i, text, *_ in _rows():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(seen[key(line)]) < 10]
        want[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = drop_repeated_lines(docs)
    assert sorted(got.columns) == sorted([*docs.columns, "n_dropped"])
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == want
    assert drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_untouched_documents_drop_nothing_without_ansi_mode(spark, docs, monkeypatch, most):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_LINES", most)
    want = Counter(r["n_dropped"] for r in drop_repeated_lines(docs).collect())
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_LINES", 1_000_000)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = Counter(r["n_dropped"] for r in drop_repeated_lines(docs).collect())
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == want and min(got) == 0


def test_contamination(spark, docs):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    plain = [t for _, t, *_ in _rows() if t]
    items = [(1, " ".join(words(plain[2])[5:19]).upper()), (10, " ".join(words(plain[3])[:10])), (2, "word"),
             (2, "word"), (3, None), (4, "!"), (5, "unheard of"), (None, " ".join(words(plain[4])[3:14]))]
    items[0] = (1, items[0][1].replace("É", "é") if "É" not in plain[2] else " ".join(words(plain[2])[5:19]))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for at in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[at:at + 10])].add(item)
    want = Counter()
    for i, text, *_ in _rows():
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if named := windows.get(tuple(w[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= named - {None}
        want[i, len(w), len(hit), tuple(sorted(map(str, found))), bool(hit)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = mark_contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert Counter((r[0], r[1], r[2], tuple(r[3]), r[4]) for r in got) == want
    assert sum(r[4] for r in got) >= 5
    assert not mark_contamination(docs, benchmark.limit(0)).where("contaminated").count()


def test_edited_benchmark_passages(spark):
    item = [f"w{i}" for i in range(30)]
    changed = [f"x{i}" if i % 10 == 5 else w for i, w in enumerate(item)]  # one in every run of ten
    added = [w for i, t in enumerate(item) for w in ([t, "new"] if i % 9 == 4 else [t])]
    short = ["a", *item[:9], "b"]  # nine words are no passage
    far = [f"x{i}" if i % 5 == 2 else w for i, w in enumerate(item)]
    texts = [["a", *item[3:13]], changed, added, short, far, [*item[:4], *item[5:11]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "w0 other")], "item_id long, text string")
    found = benchmark_passages(docs, benchmark).collect()
    assert {r["doc_id"] for r in found} == {0, 1, 2, 5} and {r["item_id"] for r in found} == {"7"}
    assert [(r["start"], r["end"]) for r in found if not r["edits"]] == [(1, 11)]
    # Windows from w0 to w20; those that begin or end with a changed word don't count.
    assert sorted((r["start"], r["end"]) for r in found if r["doc_id"] == 1) == [
        (i, i + 10) for i in range(21) if i % 10 not in (5, 6)]
    assert {(r["start"], r["end"], r["edits"]) for r in found if r["doc_id"] == 5} == {(0, 9, 1), (1, 10, 1)}
    assert {r["doc_id"] for r in benchmark_passages(docs, benchmark, distance=2).collect()} == {0, 1, 2, 4, 5}
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark, distance=1).collect()} == {3, 4}
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()} == {1, 2, 3, 4, 5}


def test_simhash_groups(docs):
    def code(text):
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = _rows()
    codes = [code(r[1]) for r in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if (codes[a] ^ codes[b]).bit_count() <= 3]
    root = _components(len(rows), links)
    least = {g: min((rows[i][0] for i in range(len(rows)) if root[i] == g and rows[i][0] is not None), default=None)
             for g in set(root)}
    want = Counter((rows[i][0], f"{codes[i]:016x}", least[root[i]]) for i in range(len(rows)))
    assert Counter(tuple(r) for r in near_duplicates(docs).collect()) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_large_simhash_groups_divide_without_losing_links(spark, monkeypatch):
    from martlet.llm import simhash_dedup
    monkeypatch.setattr(simhash_dedup, "LARGE_GROUP", 8)
    rng = np.random.default_rng(0)
    centers = rng.integers(0, 2**63, 6)
    codes = {int(c) ^ sum(1 << int(b) for b in rng.choice(62, k, replace=False))
             for c in centers for k in (0, 1, 2, 3, 4, 5) for _ in range(12)}
    codes = sorted(codes)
    links = [(a, b) for a in range(len(codes)) for b in range(a) if (codes[a] ^ codes[b]).bit_count() <= 3]
    frame = spark.createDataFrame([(c,) for c in codes], "code long")
    found = simhash_dedup.link_fingerprints(frame).collect()
    place = {c: i for i, c in enumerate(codes)}
    assert _components(len(codes), [(place[a], place[b]) for a, b in found]) == _components(len(codes), links)


def test_packing_round_trip(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    packed = pack(tokenized_pieces(docs, path, size=64, with_ids=True), 64).toPandas()
    texts = Counter()
    for key, part in packed[packed["doc_id"].notna()].groupby("doc_id"):
        if key:  # the id of the repeated row
            part = part.sort_values("piece")
            assert (part["start"] + part["length"]).tolist()[:-1] == part["start"].tolist()[1:]
            assert (part["length"].iloc[1:] == 64).all()
            texts[int(key), tuple(np.concatenate(part["input_ids"].tolist()).tolist())] += 1
    assert texts == Counter((i, (*plain.encode(t or "", add_special_tokens=False).ids, 0))
                            for i, t, *_ in _rows() if i)
    for _, part in packed.groupby("sequence_id"):
        part = part.sort_values("offset")
        assert part["offset"].tolist() == [0, *part["length"].cumsum().tolist()[:-1]] and part["length"].sum() <= 64
    free: list[int] = []
    for length in sorted(packed["length"], reverse=True):  # first fit, longest first
        at = next((i for i, room in enumerate(free) if room >= length), len(free))
        free[at:at + 1] = [(free[at] if at < len(free) else 64) - length]
    assert packed["sequence_id"].nunique() <= len(free)
    assert pack(tokenized_pieces(docs.limit(0), path)).count() == 0


def test_encoder_agrees_on_special_tokens_and_long_blanks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encode = Tokenizer.from_file(path), load_encoder(path)
    for text in ("", "a<|endoftext|> b", " " * 1_100_000 + "x", "a" * 60_000, "x\n\n  y \t"):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_packing_plan_is_complete_and_tight():
    lengths = {60: 3, 50: 2, 30: 5, 20: 4, 10: 7, 40: 2}
    plan = plan_sequences(lengths, 100)
    placed = Counter()
    for length, first, repeats, each, *_ in plan.tolist():
        assert first == placed[length]
        placed[length] += repeats * each
    assert placed == lengths
    assert max(s + r for _, _, r, _, s, _ in plan.tolist()) == -(-sum(k * v for k, v in lengths.items()) // 100)


def test_packing_plans_have_as_few_sequences_as_possible():
    def fewest(lengths: list[int], free: tuple[int, ...]) -> int:
        """By trying every place for every piece."""
        if not lengths:
            return len(free)
        first, *rest = lengths
        tries = [fewest(rest, tuple(sorted([*free[:i], room - first, *free[i + 1:]]))) for i, room in enumerate(free)
                 if room >= first and room not in free[:i]]
        return min([*tries, fewest(rest, (*free, 20 - first))])

    def sequences(lengths: list[int], size: int) -> int:
        return max(s + r for _, _, r, _, s, _ in plan_sequences(Counter(lengths), size).tolist())

    assert sequences([50, 45, 41, 39, 30, 26, 25, 24, 20], 100) == 3
    rng = random.Random(9)
    for _ in range(150):
        lengths = sorted(rng.choices(range(1, 21), k=rng.randint(1, 8)), reverse=True)
        best = fewest(lengths, ())
        counts = Counter(lengths)
        least = fewest_sequences(np.array(sorted(counts, reverse=True)), np.array([counts[n] for n in sorted(counts, reverse=True)]), 20)
        assert sequences(lengths, 20) == best and least <= best, lengths


def test_quality_learns_and_scores_everything(spark, docs):
    rng = random.Random(1)
    # Made-up good and bad texts.
    rows = [(i, " ".join(("$$$ " if i % 2 else "") + "".join(rng.choices("abcdefgh", k=5)) for _ in range(40)))
            for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (3, None), (999, 0)],
                                   "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(texts, fit_quality(texts, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300)]) > 0.95
    model = fit_quality(docs, labels.limit(0))
    scored = score_quality(docs, model)
    assert set(scored.columns) == set(docs.columns)  # takes the place of their own score
    assert scored.count() == len(_rows()) and scored.where("score between 0 and 1").count() == len(_rows())


def test_long_texts_keep_their_tokens_and_neighbours(spark, monkeypatch):
    # Made-up text, cut into many spans or into one; "overlong" is longer than a short span.
    rng = random.Random(4)
    text = " ".join(rng.choice(["overlong" * 9, "a", "b,", "c.d", "  ", "é"]) for _ in range(900))
    docs = spark.createDataFrame([(1, text), (2, "x y"), (3, None)], "doc_id long, text string").coalesce(1)
    table = np.random.default_rng(0).random((quality.SLOTS, 3))
    texts = pa.array([text, "x y", None])
    whole = quality.word_vectors(docs), quality._pooled(texts, table)
    monkeypatch.setattr(quality, "SPAN", 40)
    cut = quality.word_vectors(docs), quality._pooled(texts, table)
    assert np.allclose(whole[0], cut[0]) and np.allclose(whole[1], cut[1])


def test_shards_fit(docs):
    for limit in (100, 3000, 10**9):
        rows = assign_shards(docs, limit).collect()
        assert Counter(r["doc_id"] for r in rows) == Counter(r[0] for r in _rows())
        shards = defaultdict(list)
        for r in rows:
            shards[r["shard"]].append(r["n_bytes"])
            assert r["depth"] == len(r["shard"].partition("-")[0])
        assert all(sum(s) <= limit or len(s) == 1 for s in shards.values())
    assert len(shards) == 1


def test_written_shards_hold_all_rows(spark, docs, tmp_path):
    directory = {r["shard"]: r for r in write_shards(docs, str(tmp_path), 3000).collect()}
    rows = read_shards(spark, str(tmp_path), "doc_id long, text string, score int, n_lines int, code int").collect()
    assert Counter(tuple(r)[:5] for r in rows) == Counter(_rows())
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += len((r["text"] or "").encode())
    assert sizes == {s: r["n_bytes"] for s, r in directory.items()} and len(directory) > 3
    assert write_shards(docs.limit(0), str(tmp_path / "none")).count() == 0
    write_shards(docs, str(tmp_path / "one"))
    assert Counter(tuple(r) for r in read_shards(spark, str(tmp_path / "one"), "doc_id long").collect()) == Counter(
        (r[0], "") for r in _rows())


def test_shards_divide_equal_rows(spark):
    same = spark.range(50).selectExpr("1L as doc_id", "'twelve bytes' as text")
    sizes = Counter(r["shard"] for r in assign_shards(same, 40).collect())
    assert max(sizes.values()) == 3 and len(sizes) == 17


def test_pipeline_stages_keep_columns(spark, docs, sf001):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
        stage(spark, docs.limit(0), sf001).count()
    result = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "sequence_id", "offset"} <= set(result.columns) and result.count() > 500
    assert "input_ids" in result.columns and not result.where("input_ids is null or size(input_ids) != length").count()


def test_digest_of_kept_text(spark, sf001):
    from martlet.llm.line_dedup import repeated_lines_dropped
    kept = repeated_lines_dropped(spark, sf001).where("n_dropped = 0").select("doc_id", "kept_sha256")
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    assert all(d == hashlib.sha256(texts[i].encode()).hexdigest() for i, d in kept.collect())
