"""Word counts saved by earlier runs: merging them, ranking them, and adding newly
delivered text to running totals.

Saved rows with a null count are malformed (a line whose tab was lost) and are
skipped; rows that are exactly equal come from a copied run and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolex.plans.words import corpus, count_words, most_frequent
from thermolex.session import fresh_dir
from thermolex.sources.delimited import read_counts_tsv, write_table
from thermolex.sources.fs import is_complete, list_children
from thermolex.sources.tables import read_saved_word_counts


def usable_saved_rows(saved: DataFrame) -> DataFrame:
    """Saved rows with a count, exact copies collapsed."""
    return saved.where(F.col("cnt").isNotNull()).dropDuplicates(["word", "cnt", "run_name"])


def merge_counts(saved: DataFrame) -> DataFrame:
    """``word, cnt, runs``: totals over all runs and the number of runs listing the word."""
    rows = usable_saved_rows(saved)
    return rows.groupBy("word").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.count_distinct("run_name").alias("runs")
    )


def merge_saved_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the word counts of all saved runs into one table of totals per word and
    writes it as a table."""
    path = out_dir or fresh_dir(spark, "merged_word_counts")
    write_table(merge_counts(read_saved_word_counts(spark, data_dir)), path)
    return spark.read.parquet(path)


def top_words_from_saved_counts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words with the largest total over the saved runs; ties by word."""
    totals = merge_counts(read_saved_word_counts(spark, data_dir)).select("word", "cnt")
    return most_frequent(totals, n)


def read_saved_runs(spark: SparkSession, path: str) -> DataFrame:
    """``word, cnt, run_name`` from the ``word<TAB>count`` files of saved runs below
    ``path``. A run is named by the folder that holds its files, so a file that was copied
    inside it repeats the run's rows and does not count as another run. Lines that lost
    their tab have no count."""
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    return read_counts_tsv(spark, path).select("word", "cnt", folder.alias("run_name"))


def top_words_from_saved_files(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """The same ranking over the files of saved runs (see :func:`read_saved_runs`)."""
    return most_frequent(merge_counts(read_saved_runs(spark, path)).select("word", "cnt"), n)


# --- running totals ---------------------------------------------------------------------


def _latest_version(spark: SparkSession, state_dir: str) -> str | None:
    """The newest complete version folder of an incremental state, or None."""
    versions = [
        name for name in list_children(spark, state_dir)
        if name.startswith("v") and name[1:].isdigit()
        and is_complete(spark, f"{state_dir}/{name}/totals") and is_complete(spark, f"{state_dir}/{name}/pieces")
    ]
    return max(versions, key=lambda v: int(v[1:])) if versions else None


def add_new_text(spark: SparkSession, state_dir: str, lines: DataFrame, initial_totals: DataFrame) -> DataFrame:
    """Adds the counts of lines not yet counted to the running totals in ``state_dir``.

    The state keeps, per version, the totals and the ledger of delivered pieces
    (file name and arrival time) already counted. Lines of pieces in the ledger are
    skipped, so a rerun or a restart after a crash adds each piece once. A new version
    is written next to the old one and becomes current only when both of its parts are
    complete; the old version stays readable until then.
    """
    current = _latest_version(spark, state_dir)
    if current is None:
        totals = initial_totals.select("word", "cnt")
        ledger = spark.createDataFrame([], "file_name string, arrived_at timestamp_ntz")
        number = 0
    else:
        totals = spark.read.parquet(f"{state_dir}/{current}/totals")
        ledger = spark.read.parquet(f"{state_dir}/{current}/pieces")
        number = int(current[1:])
    fresh = lines.join(ledger, ["file_name", "arrived_at"], "left_anti")
    added = count_words(fresh)
    updated = (
        totals.unionByName(added)
        .groupBy("word")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )
    pieces = ledger.unionByName(fresh.select("file_name", "arrived_at")).distinct()
    target = f"{state_dir}/v{number + 1}"
    write_table(updated, f"{target}/totals", mode="overwrite")
    write_table(pieces, f"{target}/pieces", mode="overwrite")
    return spark.read.parquet(f"{target}/totals")


def word_count_incremental(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Adds the word counts of the delivered text to the running totals kept from
    earlier runs (the merged saved counts when there are none yet), stores the new
    totals and records which delivered pieces were counted."""
    path = state_dir or fresh_dir(spark, "word_totals")
    initial = merge_counts(read_saved_word_counts(spark, data_dir))
    return add_new_text(spark, path, corpus(spark, data_dir), initial)


# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------

_USABLE_SAVED_SQL = "usable AS (SELECT DISTINCT word, cnt, run_name FROM saved_word_counts WHERE cnt IS NOT NULL)"

MERGE_SAVED_WORD_COUNTS_SQL = f"""WITH {_USABLE_SAVED_SQL}
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, count(DISTINCT run_name) AS runs FROM usable GROUP BY word"""

TOP_WORDS_FROM_SAVED_COUNTS_SQL = f"""WITH {_USABLE_SAVED_SQL}
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM usable GROUP BY word ORDER BY cnt DESC, word LIMIT 10"""

WORD_COUNT_INCREMENTAL_SQL = f"""WITH {_USABLE_SAVED_SQL},
old AS (SELECT word, sum(cnt) AS cnt FROM usable GROUP BY word),
pieces AS (SELECT unnest(string_split(line, ' ')) AS piece FROM corpus_lines),
words AS (SELECT lower(regexp_replace(piece, '[^a-zA-Z0-9]', '', 'g')) AS word FROM pieces),
new AS (SELECT word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY word)
SELECT coalesce(old.word, new.word) AS word, CAST(coalesce(old.cnt, 0) + coalesce(new.cnt, 0) AS BIGINT) AS cnt
FROM old FULL OUTER JOIN new ON old.word = new.word"""
