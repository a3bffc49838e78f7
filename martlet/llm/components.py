"""Connected components of a link table, by alternating star contraction.

Each round hangs every node on the smallest node that its neighbours know, so
chains shorten by half or more and a few rounds suffice. Only Spark holds the
links; a round ends with a checkpoint, which lost executors don't undo.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.frames import saved


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that isn't the smallest of its component.

    ``links`` holds integer node ids in columns ``a`` and ``b``; nulls, repeated
    links and links of a node to itself are ignored. ``component`` is the
    smallest id reachable. Nodes that aren't in the result are their own
    component.
    """
    now = saved(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
                .distinct())
    state = None
    while True:
        # Hang the upper end of each link on the smallest neighbour of its lower end ...
        up = now.join(_smallest(now), F.col("lo") == F.col("node"), "left").select(
            "hi", F.coalesce("least", "lo").alias("lo")).distinct()
        # ... then both ends on the smallest neighbour of the upper one.
        both = up.join(_smallest(up), F.col("hi") == F.col("node")).select(
            F.explode(F.array("hi", "lo")).alias("hi"), F.col("least").alias("lo"))
        now = saved(both.where("hi != lo").distinct())
        new = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if new == state:
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        state = new
