"""Cleaning delivered readings: typing, quarantine, the current-reading table, and
load-level quality reports.

A delivered row is *valid* when it is not a header, its year, month and day are
whole numbers forming a real date with a four-digit year, and its temperature parses
as a number. ``-99`` is a valid value that means "missing": typed rows carry
``temp`` null and ``missing`` true for it. Every other row goes to quarantine with
the first reason that applies: ``header``, ``bad_date``, ``bad_temperature``.

The *current* reading of a city and day is the valid row with the greatest
``loaded_at``, then ``file_name``, then ``line_no``: late files and re-deliveries
replace what came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolex.functions.readings import SENTINEL, is_header, parse_number, reading_date
from thermolex.operators.dedup import latest_per_key
from thermolex.operators.partitioning import gather, spread, tasks_for, unbuffered
from thermolex.operators.upsert import upsert
from thermolex.session import fresh_dir
from thermolex.sources.delimited import write_table
from thermolex.sources.tables import CITY_TEMPS_SCHEMA, read_city_temps

# Natural key of a reading: the city as written (a null state equals a null state) and the day.
NATURAL_KEY = ["country", "state", "city", "reading_date"]
# Order that decides which delivery of a key is current.
LOAD_ORDER = ["loaded_at", "file_name", "line_no"]
TYPED_COLUMNS = [
    "region", "country", "state", "city", "reading_date", "temp", "missing", "file_name", "line_no", "loaded_at",
]
LATEST_COLUMNS = ["region", "country", "state", "city", "reading_date", "temp", "missing", "file_name", "loaded_at"]
LATEST_SCHEMA = (
    "region string, country string, state string, city string, reading_date date, temp double, missing boolean, "
    "file_name string, loaded_at timestamp_ntz"
)
RAW_COLUMNS = [name.split()[0] for name in CITY_TEMPS_SCHEMA.split(", ")]


def classify(city_temps: DataFrame) -> DataFrame:
    """Raw rows with ``t``, ``reading_date`` and ``reason`` (null for valid rows)."""
    rows = city_temps.withColumn("t", parse_number(F.col("avg_temperature"))).withColumn(
        "reading_date", reading_date(F.col("year"), F.col("month"), F.col("day"))
    )
    reason = (
        F.when(is_header(F.col("region")), F.lit("header"))
        .when(F.col("reading_date").isNull(), F.lit("bad_date"))
        .when(F.col("t").isNull(), F.lit("bad_temperature"))
    )
    return rows.withColumn("reason", reason)


def typed_rows(city_temps: DataFrame) -> DataFrame:
    """The valid rows, typed: ``region, country, state, city, reading_date, temp,
    missing, file_name, line_no, loaded_at``; repeats kept."""
    valid = classify(city_temps).where(F.col("reason").isNull())
    missing = F.col("t") == F.lit(SENTINEL)
    return valid.select(
        "region", "country", "state", "city", "reading_date",
        F.when(~missing, F.col("t")).alias("temp"), missing.alias("missing"),
        "file_name", "line_no", "loaded_at",
    )


def quarantined_rows(city_temps: DataFrame) -> DataFrame:
    """Every invalid row, all input columns unchanged, plus ``reason``."""
    return classify(city_temps).where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def latest_readings(typed: DataFrame) -> DataFrame:
    """One current row per natural key (see the module docstring)."""
    picked = latest_per_key(typed, NATURAL_KEY, LOAD_ORDER, ["region", "temp", "missing"])
    return picked.select(*LATEST_COLUMNS)


def delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivered rows, spread over the cluster's cores, or over more tasks for a
    large table, when the scan gives fewer: parsing and the latest-per-key step take most
    of the time and memory of every cleaning job. The scan itself holds no rows (see
    :func:`thermolex.operators.partitioning.unbuffered`)."""
    rows = read_city_temps(spark, data_dir)
    return spread(rows, "file_name", "line_no", min_partitions=unbuffered(spark, tasks_for(rows)))


def valid_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid delivered rows as :func:`classify` gives them, all deliveries of a city and
    day in one task."""
    valid = classify(delivered(spark, data_dir)).where(F.col("reason").isNull())
    return gather(valid, read_city_temps(spark, data_dir), *NATURAL_KEY)


def typed_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rows (see :func:`typed_rows`), all deliveries of a city and day in one task."""
    return gather(typed_rows(delivered(spark, data_dir)), read_city_temps(spark, data_dir), *NATURAL_KEY)


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current readings computed from the raw table in one aggregation."""
    return latest_readings(typed_by_day(spark, data_dir))


# --- jobs -------------------------------------------------------------------------------


def readings_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Types the delivered rows (read with an explicit all-text schema), writes the
    typed rows as a table and the rejected rows to a quarantine table, and returns
    the typed table."""
    base = out_dir or fresh_dir(spark, "readings_typed")
    raw = read_city_temps(spark, data_dir)
    write_table(typed_rows(raw), f"{base}/typed")
    write_table(quarantined_rows(raw), f"{base}/quarantine")
    return spark.read.parquet(f"{base}/typed")


def readings_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sets aside every delivered row that cannot be typed, with its reason, as a table."""
    path = out_dir or fresh_dir(spark, "readings_quarantine")
    write_table(quarantined_rows(read_city_temps(spark, data_dir)), path)
    return spark.read.parquet(path)


def reading_rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load (``file_name, loaded_at``): rows read, headers, bad dates, unparsable
    temperatures and sentinels, in one aggregation."""
    rows = classify(read_city_temps(spark, data_dir))
    reason = F.col("reason")
    return rows.groupBy("file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reason == "header").alias("header"),
        F.count_if(reason == "bad_date").alias("bad_date"),
        F.count_if(reason == "bad_temperature").alias("bad_temperature"),
        F.count_if(reason.isNull() & (F.col("t") == F.lit(SENTINEL))).alias("sentinel"),
    )


# How finely the current-reading table is partitioned by reading date.
PARTITION_UNITS = {"year": "year", "month": "month"}


def merge_latest(
    spark: SparkSession, table_dir: str, typed: DataFrame, partition_unit: str = "year", tasks: int | None = None
) -> DataFrame:
    """Upserts typed rows into the current-reading table stored at ``table_dir``.

    The table is partitioned by the first day of the reading's year (or month, with
    ``partition_unit="month"``); only the partitions the new rows touch are rewritten
    (see :func:`thermolex.operators.upsert.upsert`). Monthly partitions make a load of
    recent readings with a few late ones rewrite a few months instead of whole years,
    at the price of twelve times as many folders; choose them for large tables. The
    unit must stay the same for the life of a table. Merging rows that are already in
    the table changes nothing, because the winner of a key is a maximum. ``tasks`` is the
    number of tasks that a large load needs.
    """
    rows = typed.withColumn("reading_period", F.trunc("reading_date", PARTITION_UNITS[partition_unit]))
    upsert(spark, table_dir, rows, NATURAL_KEY, LOAD_ORDER, ["region", "temp", "missing"], "reading_period", tasks)
    return read_latest_table(spark, table_dir)


def read_latest_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored current-reading table in its published columns."""
    return spark.read.schema(LATEST_SCHEMA).parquet(table_dir).select(*LATEST_COLUMNS)


def readings_latest(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, partition_unit: str = "year"
) -> DataFrame:
    """Keeps one current reading per city and day, merging the delivered rows into the
    stored table as an upsert on the natural key (see :func:`merge_latest`)."""
    path = table_dir or fresh_dir(spark, "readings_latest")
    tasks = tasks_for(read_city_temps(spark, data_dir))
    return merge_latest(spark, path, typed_rows(delivered(spark, data_dir)), partition_unit, tasks)


def load_freshness_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median delay in days between reading date and load, per region and month of
    loading, over all valid rows. Equal delays are counted first, so the exact median
    works on a few rows per group."""
    rows = typed_rows(read_city_temps(spark, data_dir))
    delay = F.datediff(F.to_date("loaded_at"), "reading_date")
    month = F.to_date(F.trunc(F.to_date("loaded_at"), "month"))
    counts = rows.groupBy("region", month.alias("load_month"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("region", "load_month").agg(
        F.sum("n").alias("readings"), F.expr("percentile(delay, 0.5, n)").alias("median_delay_days")
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-days delivered with at least two distinct temperatures (``-99`` counts as a
    value): ``n_rows``, ``n_values`` and the current value ``latest_t``.

    Rows are first reduced per (key, value), then per key; both steps run where the
    deliveries of a city and day have been brought together.
    """
    valid = valid_by_day(spark, data_dir)
    per_value = valid.groupBy(*NATURAL_KEY, "t").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.struct(*LOAD_ORDER)).alias("last_load")
    )
    per_key = per_value.groupBy(*NATURAL_KEY).agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.max(F.struct("last_load", "t")).alias("_latest"),
    )
    return per_key.where(F.col("n_values") >= 2).select(
        *NATURAL_KEY, "n_rows", "n_values", F.col("_latest.t").alias("latest_t")
    )


def city_day_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load, the city-days it delivered again with a different temperature than the
    delivery before it (``-99`` counts as a value): ``file_name, loaded_at,
    corrected_days, mean_abs_change, max_abs_change`` (changes between numbers only).

    Copies collapse first (one row per key, load and value, reduced in every task);
    the window that orders a key's deliveries then holds one row per load that sent
    the key, a number bounded by the deliveries, not by the data's size.
    """
    valid = valid_by_day(spark, data_dir)
    deliveries = valid.groupBy(*NATURAL_KEY, "loaded_at", "file_name").agg(
        F.max(F.struct("line_no", "t")).alias("_last")
    ).select(*NATURAL_KEY, "loaded_at", "file_name", F.col("_last.t").alias("t"))
    order = Window.partitionBy(*NATURAL_KEY).orderBy("loaded_at", "file_name")
    steps = deliveries.withColumn("prev_t", F.lag("t").over(order)).where(
        F.col("prev_t").isNotNull() & (F.col("t") != F.col("prev_t"))
    )
    both_numbers = (F.col("t") != F.lit(SENTINEL)) & (F.col("prev_t") != F.lit(SENTINEL))
    change = F.when(both_numbers, F.abs(F.col("t") - F.col("prev_t")))
    return steps.groupBy("file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("corrected_days"),
        F.avg(change).alias("mean_abs_change"),
        F.max(change).alias("max_abs_change"),
    )


def late_loaded_readings(spark: SparkSession, data_dir: str, days: int = 400) -> DataFrame:
    """Per load, the valid rows loaded more than ``days`` days after their reading
    date, and the worst delay."""
    typed = typed_rows(read_city_temps(spark, data_dir))
    delay = F.datediff(F.to_date("loaded_at"), F.col("reading_date"))
    late = typed.withColumn("delay", delay).where(F.col("delay") > F.lit(days))
    return late.groupBy("file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("delay").cast("int").alias("max_delay_days")
    )



# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------

CLASSIFIED_ROWS_SQL = r"""
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(avg_temperature, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(avg_temperature AS DOUBLE) END AS t,
           CASE WHEN regexp_full_match(year, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(year AS INTEGER) END AS yi,
           CASE WHEN regexp_full_match(month, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(month AS INTEGER) END AS mi,
           CASE WHEN regexp_full_match(day, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(day AS INTEGER) END AS di
    FROM city_temps
),
dated AS (
    SELECT *,
           CASE WHEN yi BETWEEN 1000 AND 9999 AND mi BETWEEN 1 AND 12 AND di BETWEEN 1 AND 31
                THEN TRY_CAST(printf('%04d-%02d-%02d', yi, mi, di) AS DATE) END AS reading_date
    FROM parsed
),
classified AS (
    SELECT *,
           CASE WHEN region IS NOT DISTINCT FROM 'Region' THEN 'header'
                WHEN reading_date IS NULL THEN 'bad_date'
                WHEN t IS NULL THEN 'bad_temperature' END AS reason
    FROM dated
),
typed AS (
    SELECT region, country, state, city, reading_date,
           CASE WHEN t <> -99 THEN t END AS temp, t = -99 AS missing, file_name, line_no, loaded_at, t
    FROM classified WHERE reason IS NULL
),
latest AS (
    SELECT region, country, state, city, reading_date, temp, missing, file_name, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country, state, city, reading_date
            ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn
        FROM typed
    ) WHERE rn = 1
)"""

READINGS_TYPED_SQL = f"""WITH {CLASSIFIED_ROWS_SQL}
SELECT region, country, state, city, reading_date, temp, missing, file_name, line_no, loaded_at FROM typed"""

READINGS_QUARANTINE_SQL = f"""WITH {CLASSIFIED_ROWS_SQL}
SELECT region, country, state, city, month, day, year, avg_temperature, file_name, line_no, loaded_at, reason
FROM classified WHERE reason IS NOT NULL"""

READING_REJECTS_BY_FILE_SQL = f"""WITH {CLASSIFIED_ROWS_SQL}
SELECT file_name, loaded_at, count(*) AS rows,
       count(*) FILTER (WHERE reason = 'header') AS header,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'bad_temperature') AS bad_temperature,
       count(*) FILTER (WHERE reason IS NULL AND t = -99) AS sentinel
FROM classified GROUP BY file_name, loaded_at"""

READINGS_LATEST_SQL = f"""WITH {CLASSIFIED_ROWS_SQL}
SELECT * FROM latest"""

CONFLICTING_READINGS_SQL = f"""WITH {CLASSIFIED_ROWS_SQL},
chosen AS (
    SELECT country, state, city, reading_date, t AS latest_t FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country, state, city, reading_date
            ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn
        FROM typed
    ) WHERE rn = 1
),
grouped AS (
    SELECT country, state, city, reading_date, count(*) AS n_rows, count(DISTINCT t) AS n_values
    FROM typed GROUP BY country, state, city, reading_date HAVING count(DISTINCT t) >= 2
)
SELECT g.country, g.state, g.city, g.reading_date, g.n_rows, g.n_values, c.latest_t
FROM grouped g JOIN chosen c
  ON g.country = c.country AND g.state IS NOT DISTINCT FROM c.state AND g.city = c.city
 AND g.reading_date = c.reading_date"""

CITY_DAY_CORRECTIONS_SQL = f"""WITH {CLASSIFIED_ROWS_SQL},
deliveries AS (
    SELECT country, state, city, reading_date, loaded_at, file_name, arg_max(t, line_no) AS t
    FROM typed GROUP BY country, state, city, reading_date, loaded_at, file_name
),
steps AS (
    SELECT *, lag(t) OVER (PARTITION BY country, state, city, reading_date ORDER BY loaded_at, file_name) AS prev_t
    FROM deliveries
),
changed AS (
    SELECT file_name, loaded_at,
           CASE WHEN t <> -99 AND prev_t <> -99 THEN abs(t - prev_t) END AS change
    FROM steps WHERE prev_t IS NOT NULL AND t <> prev_t
)
SELECT file_name, loaded_at, count(*) AS corrected_days, avg(change) AS mean_abs_change,
       max(change) AS max_abs_change
FROM changed GROUP BY file_name, loaded_at"""

LATE_LOADED_READINGS_SQL = f"""WITH {CLASSIFIED_ROWS_SQL},
delays AS (SELECT file_name, loaded_at, CAST(loaded_at AS DATE) - reading_date AS delay FROM typed)
SELECT file_name, loaded_at, count(*) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM delays WHERE delay > 400 GROUP BY file_name, loaded_at"""

LOAD_FRESHNESS_BY_REGION_SQL = f"""WITH typed AS ({READINGS_TYPED_SQL})
SELECT region, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, count(*) AS readings,
       median(date_diff('day', reading_date, CAST(loaded_at AS DATE))) AS median_delay_days
FROM typed GROUP BY ALL"""
