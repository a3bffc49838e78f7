"""Remove lines that many documents share.

Every text is exploded into its normalised lines; each line becomes a hash, the
distinct documents of every hash are counted, and lines of hashes at or over the
threshold go. The other lines are put together again by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.frames import ascii_lower, read, saved

#: ASCII white space, stripped from both ends of a line before it is compared.
BLANKS = " \t\n\x0b\x0c\r"
#: Keys of frequent lines that are sent to every task: 20 bytes each. More are joined by shuffle, in ``SALTS`` parts.
MAX_BROADCAST_LINES = 1_000_000
SALTS = 32


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                        doc_id: str = "doc_id", text: str = "text", counts: bool = True) -> DataFrame:
    """Drop every line whose key is found in at least ``min_documents`` documents.

    A line's key is the line stripped of ASCII white space with A-Z lower-cased;
    keys under ``min_chars`` code points always stay. All lines of a frequent
    key go, in every document. Returns all columns of ``docs`` with the new
    ``text`` and, with ``counts``, in place of columns of those names, ``n_lines``
    (lines before) and ``n_dropped``.

    A null text counts as empty and comes back empty: one line, which stays.
    Rows that share a ``doc_id`` count as one document; so do all rows without
    one. Repeated rows all come back, treated alike.
    """
    lines = F.split(F.coalesce(F.col("_text"), F.lit("")), "\n", -1)
    own = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    key = F.btrim(ascii_lower("_line"), F.lit(BLANKS))
    exploded = saved(own.select("_id", F.xxhash64("_text").alias("_row"), F.posexplode(lines).alias("_at", "_line"))
                     .select("_id", "_row", "_at", key.alias("_key"))
                     .where(F.length("_key") >= max(min_chars, 1))
                     # Two hashes of different kinds: 96 bits keep unlike lines apart.
                     .select("_id", "_row", "_at", F.xxhash64("_key").alias("_k1"), F.hash("_key").alias("_k2")))
    frequent = saved(exploded.select("_k1", "_k2", "_id").distinct().groupBy("_k1", "_k2").count()
                     .where(F.col("count") >= min_documents).select("_k1", "_k2"))
    # Too many to broadcast, the keys are repeated for every salt, so that the copies of a line spread over tasks.
    small = frequent.limit(MAX_BROADCAST_LINES + 1).count() <= MAX_BROADCAST_LINES
    salts = 1 if small else SALTS
    frequent = frequent.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dropped = (exploded.withColumn("_salt", F.pmod(F.hash("_id", "_at"), F.lit(salts)))
               .join(F.broadcast(frequent) if small else frequent, ["_k1", "_k2", "_salt"]).groupBy("_id", "_row")
               .agg(F.sort_array(F.collect_set("_at")).alias("_dropped")))

    joined = docs.withColumns({"_text": F.col(text), "_row": F.xxhash64(text)}).join(
        dropped.withColumnsRenamed({"_id": "_of", "_row": "_of_row"}),
        F.col(doc_id).eqNullSafe(F.col("_of")) & (F.col("_row") == F.col("_of_row")), "left")
    # The lines between two dropped ones stay together.
    kept = F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), "_dropped"),
                                F.concat("_dropped", F.array(F.size("_lines"))),
                                lambda a, b: F.slice("_lines", a + 2, b - a - 1)))
    new = {text: F.when(F.col("_dropped").isNull(), F.coalesce("_text", F.lit("")))
           .otherwise(F.array_join(kept, "\n"))}
    if counts:
        new |= {"n_lines": F.size("_lines").cast("long"),
                "n_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long")}
    return (joined.withColumn("_lines", lines).withColumns(new)
            .drop("_text", "_row", "_of", "_of_row", "_dropped", "_lines"))


def repeated_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and a digest of what stays, for every row of ``documents``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
