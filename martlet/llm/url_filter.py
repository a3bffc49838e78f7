"""Allow or block URLs by rules, and the rest by boosted trees on lexical features.

URLs that a rule judges are labelled examples. Gradient-boosted trees learn from
them on length, depth, digit ratio, entropy, parameter counts and statistics of
the host's suffix, and judge the URLs that no rule fits.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.frames import ascii_lower, broadcast_if_small, read, saved

#: ``(verdict, host and path)``; a rule also fits the subdomains of its host.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
#: Labelled URLs that the trees learn from at most, chosen by a hash of the URL; copies count once.
MAX_TRAINING_ROWS = 20_000
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "host_labels", "suffix_share", "suffix_length")


def _fits(rule: str) -> Column:
    host, _, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")


def _first(rules: tuple[tuple[str, str], ...], part: int) -> Column:
    """``part`` of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        chosen = F.when(_fits(rule[1]), rule[part]).otherwise(chosen)
    return chosen


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (columns ``url``, ``host``, ``path``) with the columns of ``FEATURES``, never null."""
    size = F.greatest(F.length("_url"), F.lit(1))

    def count(char: str) -> Column:
        return F.length("_url") - F.length(F.replace("_url", F.lit(char)))

    entropy = F.lit(0.0)
    for char in "abcdefghijklmnopqrstuvwxyz0123456789-._~/?#=&%+:":
        entropy += F.when(count(char) > 0, -count(char) / size * F.log2(count(char) / size)).otherwise(0.0)
    rows = urls.withColumn("_url", F.lower(F.coalesce("url", F.lit("")))).withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "length": F.length("_url").cast("double"),
        "depth": (F.length("path") - F.length(F.replace("path", F.lit("/")))).cast("double"),
        "digits": (F.length("_url") - F.length(F.translate("_url", "0123456789", ""))) / size,
        "entropy": entropy,
        "parameters": (count("=") + count("&")).cast("double"),
        "host_labels": (F.length("host") - F.length(F.replace("host", F.lit(".")))).cast("double")})
    suffixes = saved(rows.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("length").alias("total")))
    everything = suffixes.agg(F.sum("n")).first()[0] or 1
    known = suffixes.select("suffix", (F.col("n") / everything).alias("suffix_share"),
                            (F.col("total") / F.col("n")).alias("suffix_length"))
    return rows.join(broadcast_if_small(known), "suffix").drop("suffix", "_url")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, max_rows: int = MAX_TRAINING_ROWS,
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row of ``pages``.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z lower-cased; the path goes on to ``?`` or ``#``. Both are empty for
    a null URL or one without ``://``. Of the rules that fit, the longest wins;
    ``rule`` is null where none does, and the trees decide. If the URLs that
    rules judge all get one verdict, so do the others; without any, they are
    allowed. Repeated rows are judged alike. Other columns are ignored.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url")).withColumns({
        "host": ascii_lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1)),
        "path": F.regexp_extract(F.coalesce("url", F.lit("")), "://[^/?#]*([^?#]*)", 1)})
    judged = rows.withColumns({"rule": _first(rules, 1), "verdict": _first(rules, 0)})
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(lexical_features(judged))
    sample = saved(ready.where("verdict is not null")
                   .select("features", (F.col("verdict") == "block").cast("double").alias("label"), "url")
                   .dropDuplicates(["url"]).orderBy(F.xxhash64("url"), "url").limit(max_rows))
    labels = [r[0] for r in sample.select("label").distinct().collect()]
    if len(labels) < 2:
        guess = F.lit("block" if labels == [1.0] else "allow")
        return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"))
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=7).fit(sample)
    scored = trees.transform(ready)
    guess = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every row of ``pages``."""
    return judge_urls(read(spark, data_dir, "pages"))
