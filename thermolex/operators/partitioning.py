"""Spreading work that a scan leaves on too few tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Readings of this number take some hundred megabytes of a task's memory when sorted.
ROWS_PER_TASK = 1_000_000


def tasks_for(table: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks a step that sorts or groups the rows of a Parquet table needs: the
    cluster's cores, or more for a large table.

    Tables can compress to a few bytes a row, so that a scan hands tens of millions of rows
    to a task, which then keeps them in memory. With tasks in proportion to the rows, that
    memory does not grow with the table. Counting reads the files' footers only.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows_per_task))


def unbuffered(spark: SparkSession, tasks: int) -> int:
    """``tasks``, or the most tasks that Spark hands rows to without gathering them in memory
    first, if that is fewer; never fewer than the cluster's cores.

    A scan may read tens of millions of rows in one task. They pass through it one by one as
    long as their number of destinations stays under this limit.
    """
    most = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return min(tasks, max(most, spark.sparkContext.defaultParallelism))


def gather(df: DataFrame, table: DataFrame, *by: str) -> DataFrame:
    """``df`` with equal values of ``by`` in one task, in as many tasks as the rows of
    ``table`` need (see :func:`tasks_for`).

    Grouping by ``by`` and more, or a window over them, then shuffles nothing again. Left to
    themselves, these use a fixed number of shuffle partitions, or merge them by their
    compressed size, so that the rows a task sorts in memory grow with the table.
    """
    return df.repartition(tasks_for(table), *by)


def spread(df: DataFrame, *by: str, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` tasks (default: the cluster's
    cores) when its scan yields fewer.

    A file stored as one unsplittable block is read by one task, and CPU-heavy work
    fused into that scan (tokenising text, parsing fields) then runs on one core.
    Hash-partitioning on ``by`` (columns that vary from row to row, such as a line id)
    spreads the rows at the cost of one shuffle of the input; a round-robin
    repartition would first sort every row to stay deterministic on retries. On a
    large input the scan already has more splits than the cluster has cores, the
    condition is false and nothing changes.
    """
    spark = df.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted, *by) if by else df.repartition(wanted)
