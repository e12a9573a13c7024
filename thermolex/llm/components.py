"""Connected groups of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolex.session import fresh_dir, write_and_free


def saved(table: DataFrame) -> DataFrame:
    """The table, written to shared storage and read back. A checkpoint would hand on what
    Spark has inferred about the columns, which doubles in every round of a loop until
    planning takes minutes. What Spark shuffled on the way leaves the disk at once."""
    folder = fresh_dir(table.sparkSession, "links")
    write_and_free(table, folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def connected(links: DataFrame) -> DataFrame:
    """``id, group`` for every id in ``links`` (columns ``a`` and ``b``, long); ``group``
    is the least id of the connected group.

    Each round merges every node into the neighbour that comes first in an order drawn
    anew in each round, which shortens chains as well as stars by a constant
    share; links between merged nodes vanish. Nodes never gather in one place: a round
    groups and joins by node, and saves what the next one reads.
    """
    links = saved(links.where("a != b").select("a", "b").distinct())
    steps: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda c: F.xxhash64(F.lit(len(steps)), c)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(order("b")).alias("first"), F.min_by("b", order("b")).alias("other"))
        step = least.select("a", F.when(order("a") <= F.col("first"), F.col("a")).otherwise(F.col("other")).alias("root"))
        step = saved(step)
        steps.append(step)
        left = links.join(step.withColumnRenamed("root", "x"), "a")
        right = step.select(F.col("a").alias("b"), F.col("root").alias("y"))
        merged = left.join(right, "b").where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        links = saved(merged.distinct())
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("group"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("a").alias("root"), F.col("root").alias("last"))
        found = saved(steps.pop().join(later, "root", "left").select("a", F.coalesce("last", "root").alias("root")))
    names = found.groupBy("root").agg(F.min("a").alias("group"))
    return found.join(names, "root").select(F.col("a").alias("id"), F.least("group", "root").alias("group"))
