"""Find benchmark passages in training documents with a positional inverted index.

Documents are stored as sequences of term numbers. Every benchmark window
(a run of consecutive words) looks up the posting lists of its rarest terms,
shifts each list by the term's place in the window and intersects them, rarest
first. What is left is compared word by word, so matches are exact.

Near matches come from the same documents: if a window occurs with k words
changed, added or missing, one of k + 1 parts of it occurs as it is. Terms of so
short parts have long posting lists, so every run of a part's length is looked up
by its hash instead, and the words around it are compared with the window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.frames import ascii_lower, broadcast_if_small, read, saved, stored

#: Everything between words: ASCII characters that are neither digits nor lower-case letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _terms(text: str) -> Column:
    """The words of ``text`` as 64-bit numbers, after A-Z were lower-cased.

    A blank is added at either end, so that the first and the last number always
    stand for the empty string before and after the words.
    """
    words = F.split(F.concat(F.lit(" "), ascii_lower(text), F.lit(" ")), NOT_WORD, -1)
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(benchmark: DataFrame, item_id: str, text: str, words: int) -> tuple[DataFrame, DataFrame]:
    """``(window, terms)`` for each different window, and ``(window, item_id)``."""
    cut = (benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).cast("string").alias("text"))
           .where(F.col("text").isNotNull()).select("item_id", _terms("text").alias("ends"))
           .select("item_id", F.slice("ends", F.lit(2), F.size("ends") - 2).alias("all")).where(F.size("all") > 0)
           .select("item_id", "all", F.explode(F.sequence(
               F.lit(1), F.greatest(F.size("all") - words + 1, F.lit(1)))).alias("at"))
           .select("item_id", F.slice("all", F.col("at"), F.lit(words)).alias("terms"))
           .select("item_id", F.xxhash64("terms").alias("window"), "terms"))
    cut = saved(cut)
    return cut.groupBy("window").agg(F.first("terms").alias("terms")), cut.select("window", "item_id").distinct()


def _term_index(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every row of ``docs`` as a sequence of terms, numbered by ``row``."""
    return stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
                  .select("doc_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("text_hash"),
                          _terms(F.coalesce("text", F.lit(""))).alias("terms")), "term-index")


def _exact(index: DataFrame, windows: DataFrame) -> DataFrame:
    """``(row, window, start, end)`` of every occurrence of ``windows`` in ``index``."""
    asked = windows.select("window", F.size("terms").alias("size"), F.posexplode("terms").alias("place", "term"))

    # How often each asked term occurs in the corpus; counted before terms are matched, so common ones cost little.
    frequency = (index.select(F.explode("terms").alias("term")).groupBy("term").count()
                 .join(asked.select("term").distinct(), "term"))
    rarest = Window.partitionBy("window").orderBy("count", "place")
    # A window with a term that the corpus lacks can't occur; the others keep their two rarest places.
    probes = saved(asked.join(frequency, "term").withColumns({
        "found": F.count("*").over(Window.partitionBy("window")), "rank": F.row_number().over(rarest)})
        .where("found = size and rank <= 2").select("window", "term", "place", "rank"))
    wanted = broadcast_if_small(saved(probes.select("term").distinct()))
    postings = saved(index.select("row", F.posexplode("terms").alias("at", "term"))
                     .join(wanted, "term", "left_semi"))

    def starts(rank: int) -> DataFrame:
        """Where windows would start, by the posting list of their ``rank``-th rarest term."""
        return (postings.join(probes.where(F.col("rank") == rank), "term")
                .select("row", "window", (F.col("at") - F.col("place")).alias("start")))

    single = windows.where(F.size("terms") == 1).select("window")
    first = starts(1).where("start >= 1")
    both = first.join(starts(2), ["row", "window", "start"], "left_semi").unionByName(
        first.join(single, "window", "left_semi"))
    candidates = broadcast_if_small(saved(both.join(windows, "window")))
    return saved(index.select("row", F.col("terms").alias("text")).join(candidates, "row")
                 .where(F.slice("text", F.col("start") + 1, F.size("terms")) == F.col("terms"))
                 .select("row", "window", "start", (F.col("start") + F.size("terms")).alias("end")))


def _matches(index: DataFrame, windows: DataFrame, words: int, distance: int) -> DataFrame:
    """``(row, window, start, end, edits)`` of the exact matches and, up to ``distance`` edits, the near ones."""
    if not 0 <= distance < words:
        raise ValueError(f"distance must be from 0 to {words - 1}, not {distance}")
    if not distance:
        return _exact(index, windows).withColumn("edits", F.lit(0))
    cuts = [i * words // (distance + 1) for i in range(distance + 2)]
    parts = saved(windows.where(F.size("terms") == words).select("window", F.explode(F.array(*[
        F.struct(F.lit(a).alias("place"), F.slice("terms", a + 1, b - a).alias("terms"))
        for a, b in zip(cuts, cuts[1:], strict=False)])).alias("part"))
        .select("window", "part.*", F.xxhash64("part.terms").alias("part")))
    exact = _exact(index, windows).withColumn("edits", F.lit(0))

    asked = broadcast_if_small(parts.drop("terms"))

    def found(length: int) -> DataFrame:
        """Where runs of ``length`` terms are parts of windows."""
        runs = F.transform("terms", lambda _, i: F.xxhash64(F.slice("terms", i + 1, F.lit(length))))
        return index.select("row", F.posexplode(runs).alias("start", "part")).join(asked, "part")

    lengths = {b - a for a, b in zip(cuts, cuts[1:], strict=False)}
    around = broadcast_if_small(saved(
        reduce(DataFrame.unionByName, map(found, lengths)).select("row", "window", (F.col("start") - F.col("place")).alias("at"))
        .distinct().join(windows, "window")))
    # Words before the part can shift the start, and words after it the end, by one for each edit.
    shifts = [(a, b) for a in range(-distance, distance + 1) for b in range(-distance, distance + 1)
              if abs(a) + abs(b) <= distance and words + b > a]
    letters = "".join(chr(33 + i) for i in range(words + 1))

    def spelled(terms: str) -> Column:
        """A letter for each term, by its place in the window, so that edits of words are edits of letters."""
        return F.array_join(F.transform(terms, lambda t: F.substring(
            F.lit(letters), F.array_position(F.col("terms"), t).cast("int") + 1, F.lit(1))), "")

    near = (index.select("row", F.col("terms").alias("text")).join(around, "row")
            .select("row", "window", "terms", F.explode(F.array(*[
                F.struct((F.col("at") + a).alias("start"), (F.col("at") + words + b).alias("end"),
                         F.slice("text", F.greatest(F.col("at") + a + 1, F.lit(1)), words + b - a).alias("span"))
                for a, b in shifts])).alias("near"))
            .select("row", "window", "terms", "near.*")
            .where((F.col("start") >= 1) & (F.size("span") == F.col("end") - F.col("start"))
                   & (F.get("span", F.lit(0)) == F.get("terms", F.lit(0)))
                   & (F.element_at("span", -1) == F.element_at("terms", -1)))
            .select("row", "window", "start", "end", F.levenshtein(spelled("span"), spelled("terms")).alias("edits"))
            .where(F.col("edits").between(1, distance)).distinct())
    return saved(exact.unionByName(near))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, words: int = 10, distance: int = 1,
                       doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """Where windows of ``benchmark`` occur in ``docs``, exactly or with up to ``distance`` words edited.

    An edit is a word changed, added or left out between the first and the last
    word of a window, which must both be there. Items shorter than ``words`` are
    only found exactly. Returns a row per match and item: ``doc_id``, ``row``
    (tells rows that share a ``doc_id`` apart), ``item_id``, ``start`` and ``end``
    (words of the document, from 0, without the end) and ``edits`` (0 if exact).
    """
    index = _term_index(docs, doc_id, text)
    windows, items = _windows(benchmark, item_id, item_text, words)
    return (_matches(index, windows, words, distance).join(items, "window").join(index.select("doc_id", "row"), "row")
            .select("doc_id", "row", "item_id", (F.col("start") - 1).alias("start"), (F.col("end") - 1).alias("end"),
                    "edits").distinct())


def mark_contamination(docs: DataFrame, benchmark: DataFrame, words: int = 10, doc_id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       distance: int = 0) -> DataFrame:
    """Mark the document words that lie inside an occurrence of a benchmark window.

    A window is ``words`` consecutive words of an item; a shorter item with
    words is one window. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (sorted
    strings: ids of items with an occurring window), ``text_hash`` and
    ``contaminated`` (``n_hit > 0``). With a ``distance``, near matches count
    too, as in :func:`benchmark_passages`.

    Null texts and texts without words have no words and no hits. Items without
    words match nothing; items that share an id are reported once, and matches
    of an item without id count as hits but name no item. Rows that share a
    ``doc_id`` are judged one by one. Other columns are ignored.
    """
    index = _term_index(docs, doc_id, text)
    windows, items = _windows(benchmark, item_id, item_text, words)
    found = _matches(index, windows, words, distance)

    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    hits = (found.groupBy("row", "start").agg(F.max("end").alias("end"))
            .withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
            .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.greatest("start", "covered"), F.lit(0)))
                                .alias("n_hit")))
    named = (found.select("row", "window").distinct().join(items, "window").groupBy("row")
             .agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (index.select("doc_id", "text_hash", "row", (F.size("terms") - 2).cast("long").alias("n_words"))
            .join(hits, "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_hash")
            .withColumn("contaminated", F.col("n_hit") > 0))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 10, doc_id: str = "doc_id",
                      text: str = "text", distance: int = 0) -> DataFrame:
    """``docs`` without the rows that hold any window of ``benchmark``, also with up to ``distance`` words edited."""
    marked = mark_contamination(docs, benchmark, words, doc_id, text, distance=distance).where("contaminated")
    found = marked.select(F.col("doc_id").alias("_hit_id"), F.col("text_hash").alias("_hit_hash"))
    return docs.join(found, docs[doc_id].eqNullSafe(F.col("_hit_id")) & (F.xxhash64(docs[text]) == F.col("_hit_hash")),
                     "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-word benchmark matches of every row of ``documents``, with a digest of the items found."""
    marked = mark_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
