"""Upserting rows into a stored Parquet table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermolex.operators.dedup import latest_per_key
from thermolex.operators.partitioning import tasks_for
from thermolex.sources.fs import is_complete, list_children, path_exists, remove, touch

APPLIED = "_APPLIED"


def _write(
    rows: DataFrame, path: str, partition_col: str | None, replace_touched: bool = False, in_order: bool = False
) -> None:
    if partition_col and not in_order:
        # Gather each partition's rows into a few well-sized tasks (splitting a skewed
        # one), so every task does not write a small file into every partition.
        rows = rows.hint("rebalance", partition_col)
    writer = rows.write.mode("overwrite")
    if partition_col:
        writer = writer.partitionBy(partition_col)
        if replace_touched:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _apply(spark: SparkSession, merge: str, table_dir: str, schema: StructType, partition_col: str | None) -> None:
    """Puts the rows of a finished merge in place of the partitions they replace."""
    _write(spark.read.schema(schema).parquet(merge), table_dir, partition_col, replace_touched=True)
    touch(spark, f"{merge}/{APPLIED}")


def upsert(
    spark: SparkSession,
    table_dir: str,
    updates: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    partition_col: str | None = None,
    tasks: int | None = None,
) -> None:
    """Merges ``updates`` into the table at ``table_dir``: per key, the row with the
    greatest ``order`` tuple wins, whether it was stored or new.

    With a ``partition_col``, only the partitions the updates touch are read, merged
    and rewritten; the rest of the table is not touched, so the cost follows the update,
    not the table. Without one the whole table is rewritten, which suits small tables.

    Merged rows are first written to a folder of their own beside the table
    (``<table>_merges/<number>``), then put in place, and the folder goes. If that is
    interrupted, the next upsert puts them in place first, so no stored row is lost.
    Applying the same updates twice leaves the table as after the first time.

    ``tasks`` is the number of tasks that many updates need (see
    :func:`thermolex.operators.partitioning.tasks_for`). Each then gets an equal share of
    them, in the order of the table's partitions, and both groups and writes it, so that what
    it sorts in memory does not grow with the updates.
    """
    part = [partition_col] if partition_col else []
    columns = [*keys, *order, *values, *part]
    if tasks:
        updates = updates.repartitionByRange(tasks, *part, *keys)
    incoming = latest_per_key(updates.select(*columns), [*keys, *part], order, values).select(*columns)
    schema = incoming.schema
    merges = f"{table_dir.rstrip('/')}_merges"
    earlier = list_children(spark, merges)
    if earlier:
        last = f"{merges}/{earlier[-1]}"
        if is_complete(spark, last) and not path_exists(spark, f"{last}/{APPLIED}"):
            _apply(spark, last, table_dir, schema, partition_col)
    if not is_complete(spark, table_dir):
        _write(incoming, table_dir, partition_col, in_order=bool(tasks))
        return
    incoming = incoming.checkpoint()
    stored = spark.read.schema(schema).parquet(table_dir).select(*columns)
    if partition_col:
        # A few values of a calendar: as literals they keep other folders from being read.
        touched = [row[0] for row in incoming.select(partition_col).distinct().collect()]
        stored = stored.where(F.col(partition_col).isin(touched))
    rows = stored.unionByName(incoming)
    if tasks:
        rows = rows.repartitionByRange(tasks_for(rows), *part, *keys)
    merged = latest_per_key(rows, [*keys, *part], order, values).select(*columns)
    merge = f"{merges}/{int(earlier[-1]) + 1 if earlier else 0:08d}"
    _write(merged, merge, partition_col, in_order=bool(tasks))
    _apply(spark, merge, table_dir, schema, partition_col)
    # The table holds its rows now. Only one that was interrupted stays behind.
    remove(spark, merge)
