"""Divide a table into shards of a bounded size by extendible hashing.

A directory maps the leading bits of a row's hash to shards. All rows start in
one bucket; a bucket over the byte limit splits on the next bit, and only it, so
shards stay near the limit however uneven the rows are. Splits work on byte
counts by prefix, not on the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.frames import read, saved, stored

#: Bytes of a shard at most.
MAX_SHARD_BYTES = 16 << 20
#: Bits that one pass over the counts can split on; buckets still too large go through another pass.
BITS_PER_PASS = 16
_HASH_BITS = 64


def _split(cells: DataFrame, done: int, bits: int, limit: int) -> DataFrame:
    """``(cell, depth, bytes)``: for each prefix of ``done + bits`` bits the shallowest bucket that fits.

    A single row always fits. Where no bucket does, ``depth`` is null.
    """
    levels = cells.select("cell", "bytes", "rows", F.explode(F.sequence(F.lit(done), F.lit(done + bits))).alias("depth"))
    bucket = F.expr(f"shiftright(cell, {done + bits} - depth)")
    sums = levels.groupBy("depth", bucket.alias("bucket")).agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    fitting = (levels.drop("bytes", "rows").withColumn("bucket", bucket)
               .join(sums.where((F.col("bytes") <= limit) | (F.col("rows") == 1)), ["depth", "bucket"])
               .groupBy("cell").agg(F.min(F.struct("depth", "bytes")).alias("least")))
    return cells.select("cell").join(fitting, "cell", "left").select("cell", "least.depth", "least.bytes")


def assign_shards(rows: DataFrame, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id",
                  text: str = "text", number: str | None = None) -> DataFrame:
    """``key``, ``n_bytes``, ``depth``, ``shard`` and ``shard_bytes`` for every row of ``rows``.

    A row counts the UTF-8 bytes of its text; a null text has none. ``shard`` is
    the hash prefix of ``depth`` bits as text of zeros and ones, followed by
    ``-<n>`` where rows of one hash had to be divided further. No shard is over
    ``max_bytes`` but one that holds a single larger row. Equal rows have equal
    hashes; they are dealt out in turn. Other columns are ignored, but for ``number``,
    a unique number of each row, which is kept if given.
    """
    # The sign bit is flipped away by keeping 62 bits, which sort and shift as plain numbers.
    width = _HASH_BITS - 2
    light = saved(rows.select(F.col(key).alias("key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
                              .alias("n_bytes"), F.shiftrightunsigned(F.xxhash64(key, text), 2).alias("hash"),
                              (F.col(number) if number else F.monotonically_increasing_id()).alias("at")))
    left, parts, done = light, [], 0
    while done < width:
        bits = min(BITS_PER_PASS, width - done)
        cell = F.shiftright("hash", width - done - bits)
        cells = saved(left.groupBy(cell.alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows")))
        leaves = saved(_split(cells, done, bits, max_bytes))
        placed = left.withColumn("cell", cell).join(leaves, "cell")
        parts.append(placed.where("depth is not null").select(
            "key", "n_bytes", "depth",
            F.expr(f"lpad(bin(shiftright(cell, {done + bits} - depth)), depth, '0')").alias("shard"),
            F.col("bytes").alias("shard_bytes"), "at"))
        left = saved(placed.where("depth is null").select("key", "n_bytes", "hash", "at"))
        done += bits
        if left.isEmpty():
            break
    else:
        parts.append(_deal(left, width, max_bytes))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumnsRenamed({"key": key, "at": number}) if number else result.drop("at").withColumnRenamed("key", key)


def write_shards(rows: DataFrame, folder: str, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Write all columns of ``rows`` to ``<folder>/rows``, a folder for each shard, and the directory beside it.

    Returns the directory (``<folder>/directory``): ``shard``, ``depth``, ``n_rows``
    and ``n_bytes`` of text. The shard of a ``key`` is found by the leading bits of its
    hash. A column named ``shard`` is replaced.
    """
    numbered = stored(rows.drop("shard").withColumn("_number", F.monotonically_increasing_id()), "unsharded")
    assigned = saved(assign_shards(numbered, max_bytes, key, text, "_number").select("_number", "shard", "depth", "n_bytes"))
    # A folder can't be named by an empty prefix, which a single shard has.
    (numbered.join(assigned.select("_number", F.concat(F.lit("bits"), "shard").alias("shard")), "_number").drop("_number")
     .repartition("shard").sortWithinPartitions("shard").write.partitionBy("shard").parquet(f"{folder}/rows"))
    directory = assigned.groupBy("shard", "depth").agg(F.count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes"))
    directory.write.parquet(f"{folder}/directory")
    return rows.sparkSession.read.schema(directory.schema).parquet(f"{folder}/directory")


def read_shards(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """The rows under ``folder`` with their ``shard``; ``columns`` names and types those to read."""
    rows = spark.read.schema(f"{columns}, shard string").parquet(f"{folder}/rows")
    return rows.withColumn("shard", F.substring("shard", 5, 1000))


def _deal(equal: DataFrame, width: int, max_bytes: int) -> DataFrame:
    """Divide rows of equal hash and size by their number among them, counted block by block."""
    block = F.shiftright("at", 16)
    counts = equal.groupBy("hash", block.alias("block")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("hash", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("hash", "block").orderBy("at")) - 1
    per_shard = F.greatest(F.floor(F.lit(max_bytes) / F.greatest("n_bytes", F.lit(1))), F.lit(1))
    numbered = (equal.withColumn("block", block).withColumn("inside", inside).join(first, ["hash", "block"])
                .withColumn("turn", F.floor((F.col("first") + F.col("inside")) / per_shard)))
    sizes = numbered.groupBy("hash", "turn").agg(F.sum("n_bytes").alias("shard_bytes"))
    return numbered.join(sizes, ["hash", "turn"]).select(
        "key", "n_bytes", F.lit(width).alias("depth"),
        F.concat(F.lpad(F.bin("hash"), width, "0"), F.lit("-"), F.col("turn").cast("string")).alias("shard"),
        "shard_bytes", "at")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every row of ``documents``, at 16 MiB of text a shard."""
    return assign_shards(read(spark, data_dir, "documents"))
