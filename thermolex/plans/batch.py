"""One entry point per domain that produces several reports from one read of the data,
writes each to its own folder, and on a rerun after a stop rewrites only the reports
that did not finish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolex.functions.formatting import key_label
from thermolex.functions.readings import SENTINEL, parse_int
from thermolex.plans.capitals import DEFAULT_MIN_YEAR, capital_names
from thermolex.plans.temperature import DEFAULT_COUNTRY, DEFAULT_REGION, DELIVERED_ROWS_SQL, delivered_rows
from thermolex.plans.words import DEFAULT_TERMS, WORDS_SQL, corpus, count_words, most_frequent
from thermolex.session import fresh_dir
from thermolex.sources.delimited import read_counts_tsv, read_tsv, write_tsv
from thermolex.sources.fs import is_complete, list_children, touch
from thermolex.sources.tables import read_capital_list, read_city_temps

TEMPERATURE_REPORTS = ("region", "year", "city", "capital")
WORD_REPORTS = ("count", "search", "top")


def temperature_report_rows(
    city_temps: DataFrame, capital_list: DataFrame, region: str, country: str, min_year: int
) -> DataFrame:
    """``report, name, avg_temp`` for the four reports from a single scan and a single
    aggregation.

    Each kept reading is tagged with every report it belongs to (an array of
    (report, name) pairs, exploded), and one grouped mean computes all four. Capital
    names arrive through a checked broadcast join that only adds a flag, so no
    reading is shuffled to meet the lookup.
    """
    rows = delivered_rows(city_temps).where(F.col("t").isNotNull() & (F.col("t") != F.lit(SENTINEL)))
    flags = capital_names(capital_list).withColumn("is_capital", F.lit(True))
    rows = rows.join(flags, "city", "left").withColumn("year_int", parse_int(F.col("year")))
    tag = F.struct
    tags = F.array(
        tag(F.lit("region").alias("report"), F.col("region").alias("name")),
        F.when(
            (F.col("region") == region) & F.col("year_int").isNotNull(),
            tag(F.lit("year").alias("report"), F.col("year_int").cast("string").alias("name")),
        ),
        F.when(F.col("country") == country, tag(F.lit("city").alias("report"), F.col("city").alias("name"))),
        F.when(
            F.col("is_capital") & (F.col("year_int") >= min_year),
            tag(F.lit("capital").alias("report"), key_label(F.col("city"), F.col("country")).alias("name")),
        ),
    )
    tagged = rows.select(F.explode(tags).alias("tag"), "t").where(F.col("tag").isNotNull())
    return tagged.groupBy(F.col("tag.report").alias("report"), F.col("tag.name").alias("name")).agg(
        F.avg("t").alias("avg_temp")
    )


def temperature_reports_batch(
    spark: SparkSession,
    data_dir: str,
    region: str = DEFAULT_REGION,
    country: str = DEFAULT_COUNTRY,
    min_year: int = DEFAULT_MIN_YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """The region, year, city and capital reports, each in its own folder
    ``<out>/report=<name>``, written by one job from one scan and one aggregation.

    The write commits all its folders together. A rerun after a stop finds the
    folders of a finished run and leaves them as they are; reports whose folder is
    missing are computed and written again (dynamic partition overwrite touches only
    those). Returns the union of the four reports.
    """
    base = out_dir or fresh_dir(spark, "temperature_reports")
    finished = is_complete(spark, base)
    # An empty report has no folder of its own, so it leaves a mark.
    empty = f"{base}/_empty"
    written = {*list_children(spark, base), *(f"report={name}" for name in list_children(spark, empty))}
    pending = [r for r in TEMPERATURE_REPORTS if not (finished and f"report={r}" in written)]
    if pending:
        rows = temperature_report_rows(
            read_city_temps(spark, data_dir), read_capital_list(spark, data_dir), region, country, min_year
        ).where(F.col("report").isin(pending))
        writer = rows.write.mode("overwrite").partitionBy("report")
        if finished:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(base)
        folders = list_children(spark, base)
        for report in pending:
            if f"report={report}" not in folders:
                touch(spark, f"{empty}/{report}")
    return spark.read.schema("name string, avg_temp double, report string").parquet(base).select("report", "name", "avg_temp")


def word_reports_batch(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = DEFAULT_TERMS,
    n: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """The word count, term search and top words reports, each written to its own
    folder as ``word<TAB>count`` lines.

    The corpus is read and counted once, for the ``count`` report; the ``search``
    and ``top`` reports are derived from the saved counts, which hold one row per
    distinct word. A rerun after a stop rewrites only unfinished reports, and
    finished ones stay byte for byte as they were.
    """
    base = out_dir or fresh_dir(spark, "word_reports")
    paths = {r: f"{base}/{r}" for r in WORD_REPORTS}
    if not is_complete(spark, paths["count"]):
        write_tsv(count_words(corpus(spark, data_dir)).orderBy("word"), paths["count"], mode="overwrite")
    counts = read_counts_tsv(spark, paths["count"])
    if not is_complete(spark, paths["search"]):
        hits = counts.where(F.col("word").isin(sorted(set(terms))))
        write_tsv(hits.orderBy("word"), paths["search"], mode="overwrite")
    if not is_complete(spark, paths["top"]):
        write_tsv(most_frequent(counts, n).coalesce(1), paths["top"], mode="overwrite")
    parts = [
        read_tsv(spark, paths[r], "word string, cnt bigint").select(F.lit(r).alias("report"), "word", "cnt")
        for r in WORD_REPORTS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------

WORD_REPORTS_BATCH_SQL = f"""WITH {WORDS_SQL},
counts AS (SELECT word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY word)
SELECT 'count' AS report, word, cnt FROM counts
UNION ALL
SELECT 'search', word, cnt FROM counts WHERE word IN ('america', 'president', 'washington')
UNION ALL
SELECT 'top', word, cnt FROM (SELECT * FROM counts ORDER BY cnt DESC, word LIMIT 10)"""

TEMPERATURE_REPORTS_BATCH_SQL = f"""WITH {DELIVERED_ROWS_SQL},
kept AS (SELECT * FROM delivered WHERE t IS NOT NULL AND t <> -99),
capitals AS (SELECT DISTINCT capital FROM capital_list WHERE capital IS NOT NULL)
SELECT 'region' AS report, region AS name, avg(t) AS avg_temp FROM kept GROUP BY region
UNION ALL
SELECT 'year', CAST(y AS VARCHAR), avg(t) FROM kept WHERE region = 'Asia' AND y IS NOT NULL GROUP BY y
UNION ALL
SELECT 'city', city, avg(t) FROM kept WHERE country = 'Spain' GROUP BY city
UNION ALL
SELECT 'capital', city || ', ' || country, avg(t) FROM kept
WHERE y >= 2000 AND city IN (SELECT capital FROM capitals) GROUP BY city, country"""
