"""What was known when: readings arrive late and are corrected, so a report made earlier may
differ from today's.

The value of a city and day known at a moment is that of its latest delivery until then,
chosen like a current reading (see :mod:`thermolex.plans.readings`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolex.operators.dedup import latest_per_key
from thermolex.plans.readings import CLASSIFIED_ROWS_SQL, LOAD_ORDER, NATURAL_KEY, typed_by_day
from thermolex.session import fresh_dir
from thermolex.sources.delimited import write_table

VALUES = ["region", "temp", "missing"]


def yearly_mean_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``region, year, first_days, first_avg, current_days, current_avg``: each region's
    yearly mean as first reported, from what had been loaded before February of the next
    year, beside the mean of all that is known today.

    Both reports choose among a city-day's deliveries in the same aggregation, so the rows
    are shuffled once.
    """
    typed = typed_by_day(spark, data_dir)
    row = F.struct(*LOAD_ORDER, *VALUES)
    deadline = F.make_date(F.year("reading_date") + 1, F.lit(2), F.lit(1)).cast("timestamp_ntz")
    chosen = typed.groupBy(*NATURAL_KEY).agg(
        F.max(F.when(F.col("loaded_at") < deadline, row)).alias("first"), F.max(row).alias("current")
    )

    def report(name: str):
        fields = [F.col(f"{name}.{c}").alias(c) for c in VALUES]
        return F.struct(F.lit(name == "first").alias("is_first"), *fields)

    reported = chosen.select(F.year("reading_date").alias("year"), F.inline(F.array(report("first"), report("current"))))
    first = F.col("is_first")
    return reported.where(~F.col("missing")).groupBy("region", "year").agg(
        F.count_if(first).alias("first_days"),
        F.avg(F.when(first, F.col("temp"))).alias("first_avg"),
        F.count_if(~first).alias("current_days"),
        F.avg(F.when(~first, F.col("temp"))).alias("current_avg"),
    )


def value_periods(typed: DataFrame) -> DataFrame:
    """Every value a city-day has had, with the period in which it was the known one:
    ``country, state, city, reading_date, region, temp, missing, valid_from, valid_to``.

    ``valid_to`` is when another value replaced it, null while it holds. Deliveries that
    repeat the known value start no new period. Copies collapse first, so the window of a
    city-day holds one row per load that sent it.
    """
    loads = latest_per_key(typed, [*NATURAL_KEY, "loaded_at"], ["file_name", "line_no"], VALUES)
    by_load = Window.partitionBy(*NATURAL_KEY).orderBy("loaded_at")
    value = F.struct(*VALUES)
    is_new = F.row_number().over(by_load) == 1
    changed = loads.withColumn("changed", is_new | ~value.eqNullSafe(F.lag(value).over(by_load))).where("changed")
    return changed.select(
        *NATURAL_KEY, *VALUES, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_load).alias("valid_to")
    )


def readings_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the history of every city-day as a table, so that any earlier report can be
    made again (see :func:`value_periods` and :func:`readings_as_of`)."""
    path = out_dir or fresh_dir(spark, "readings_history")
    write_table(value_periods(typed_by_day(spark, data_dir)), path)
    return spark.read.parquet(path)


def readings_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The readings as they were known at a moment (``yyyy-MM-dd HH:mm:ss``)."""
    at = F.lit(moment).cast("timestamp_ntz")
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(known).select(*NATURAL_KEY, *VALUES)


# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------

YEARLY_MEAN_REVISIONS_SQL = f"""WITH {CLASSIFIED_ROWS_SQL},
early AS (
    SELECT region, reading_date, temp, missing, row_number() OVER (
        PARTITION BY country, state, city, reading_date ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn
    FROM typed WHERE loaded_at < make_date(year(reading_date) + 1, 2, 1)
),
reports AS (
    SELECT region, year(reading_date) AS year, temp, true AS is_first FROM early WHERE rn = 1 AND NOT missing
    UNION ALL
    SELECT region, year(reading_date), temp, false FROM latest WHERE NOT missing
)
SELECT region, year, count(*) FILTER (WHERE is_first) AS first_days, avg(temp) FILTER (WHERE is_first) AS first_avg,
       count(*) FILTER (WHERE NOT is_first) AS current_days, avg(temp) FILTER (WHERE NOT is_first) AS current_avg
FROM reports GROUP BY region, year"""

READINGS_HISTORY_SQL = f"""WITH {CLASSIFIED_ROWS_SQL},
loads AS (
    SELECT country, state, city, reading_date, loaded_at,
           arg_max({{'r': region, 't': temp, 'm': missing}}, {{'f': file_name, 'l': line_no}}) AS v
    FROM typed GROUP BY country, state, city, reading_date, loaded_at
),
changes AS (
    SELECT *, row_number() OVER day AS k, lag(v) OVER day AS before
    FROM loads WINDOW day AS (PARTITION BY country, state, city, reading_date ORDER BY loaded_at)
)
SELECT country, state, city, reading_date, v.r AS region, v.t AS temp, v.m AS missing, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY country, state, city, reading_date ORDER BY loaded_at) AS valid_to
FROM changes WHERE k = 1 OR v IS DISTINCT FROM before"""
