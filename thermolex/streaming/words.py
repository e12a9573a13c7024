"""Streaming word counts and top words over delivered text lines.

The running count of every word lives in Spark's state store (checkpointed, one
entry per distinct word, spread over the shuffle partitions). Each micro-batch emits
only the words whose count changed, with their new totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermolex.operators.aggregate import count_by
from thermolex.operators.rank import top_n
from thermolex.operators.tokenize import line_words
from thermolex.sources.fs import is_complete, list_children
from thermolex.sources.tables import CORPUS_LINES_SCHEMA
from thermolex.streaming.sources import landing_stream, start

TOP_SCHEMA = "word string, cnt bigint"


def running_counts(lines: DataFrame) -> DataFrame:
    """Running ``word, cnt`` over a stream of lines (a stateful aggregation)."""
    return count_by(line_words(lines), "word")


def _newest_top(spark: SparkSession, top_dir: str, before: int | None = None) -> str | None:
    """Folder of the last finished batch (before a given one), or None."""
    ids = [int(name.split("=")[1]) for name in list_children(spark, top_dir) if name.startswith("batch_id=")]
    for batch_id in sorted(ids, reverse=True):
        folder = f"{top_dir}/batch_id={batch_id}"
        if (before is None or batch_id < before) and is_complete(spark, folder):
            return folder
    return None


def start_word_count_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the table of word counts at ``table_dir`` current as text files land in
    ``source``.

    Each batch writes only the words whose total changed, to its own partition
    ``batch_id=<id>`` (overwritten if the batch is replayed, so it is written once in
    effect). A word's count is its largest total over the batches, since totals only
    grow; :func:`read_word_counts` takes that maximum with a hash aggregation, and
    :func:`compact_word_counts` folds old batches into one.
    """

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        updates.select("word", "cnt").write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    lines = landing_stream(spark, source, CORPUS_LINES_SCHEMA, files_per_trigger)
    writer = (
        running_counts(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    return start(writer, available_now)


def read_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current word counts: ``word, cnt``."""
    return spark.read.parquet(table_dir).groupBy("word").agg(F.max("cnt").alias("cnt"))


def compact_word_counts(spark: SparkSession, table_dir: str, compacted_dir: str) -> DataFrame:
    """Writes the current counts as one table (for readers that want no merge) and
    returns it; the batch log itself is left in place."""
    read_word_counts(spark, table_dir).write.mode("overwrite").parquet(compacted_dir)
    return spark.read.parquet(compacted_dir)


def start_top_words_stream(
    spark: SparkSession,
    source: str,
    top_dir: str,
    checkpoint_dir: str,
    n: int = 10,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the ``n`` most frequent words at ``top_dir`` current as text files land.

    Counts only grow, so a word outside the current top that did not change in a
    batch cannot enter it: the new top is the top of (old top + changed words). Each
    batch therefore reads ``n`` stored rows and its own updates, never the whole
    vocabulary. Every batch's top has a folder of its own, and the newest finished one
    counts, so a batch that is stopped while writing and replayed loses nothing.
    """

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        candidates = updates.select("word", "cnt")
        before = _newest_top(spark, top_dir, batch_id)
        if before:
            candidates = spark.read.schema(TOP_SCHEMA).parquet(before).unionByName(candidates)
        # Totals only grow: the largest one of a word is its newest.
        totals = candidates.groupBy("word").agg(F.max("cnt").alias("cnt"))
        best = top_n(totals, n, F.col("cnt").desc(), F.col("word").asc())
        best.coalesce(1).write.mode("overwrite").parquet(f"{top_dir}/batch_id={batch_id}")

    lines = landing_stream(spark, source, CORPUS_LINES_SCHEMA, files_per_trigger)
    writer = (
        running_counts(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    return start(writer, available_now)


def read_top_words(spark: SparkSession, top_dir: str) -> DataFrame:
    """The stored top words: ``word, cnt``, largest first."""
    newest = _newest_top(spark, top_dir)
    rows = spark.read.schema(TOP_SCHEMA).parquet(newest) if newest else spark.createDataFrame([], TOP_SCHEMA)
    return rows.orderBy(F.col("cnt").desc(), F.col("word").asc())
