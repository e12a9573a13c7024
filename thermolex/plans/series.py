"""Daily series of each city: short gaps filled, heat waves, and readings out of the usual.

All jobs use the current readings that are not missing (see
:mod:`thermolex.plans.analytics`). Their windows hold one city's days, whose number the
calendar bounds, not the data's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolex.plans.analytics import CITY, present, present_by_city
from thermolex.plans.readings import CLASSIFIED_ROWS_SQL
from thermolex.session import fresh_dir
from thermolex.sources.delimited import write_table


def fill_gaps(readings: DataFrame, max_gap: int) -> DataFrame:
    """``country, state, city, day, temp, filled``: every reading, and a value for each day
    of the gaps of at most ``max_gap`` days, on the straight line between the readings
    beside the gap. Nothing is filled before a city's first reading or after its last."""
    by_day = Window.partitionBy(*CITY).orderBy("reading_date")
    steps = readings.select(
        *CITY,
        "reading_date",
        "temp",
        F.lead("temp").over(by_day).alias("next_temp"),
        F.datediff(F.lead("reading_date").over(by_day), "reading_date").alias("days"),
    )
    # Days after the reading that belong to it: none where the next one follows or is too far.
    is_short = F.col("days").between(2, max_gap + 1)
    after = F.when(is_short, F.sequence(F.lit(0), F.col("days") - 1)).otherwise(F.array(F.lit(0)))
    days = steps.withColumn("after", F.explode(after))
    line = F.col("temp") + (F.col("next_temp") - F.col("temp")) * F.col("after") / F.col("days")
    filled = F.col("after") > 0
    return days.select(
        *CITY,
        F.date_add("reading_date", F.col("after")).alias("day"),
        F.when(filled, line).otherwise(F.col("temp")).alias("temp"),
        filled.alias("filled"),
    )


def daily_series_filled(
    spark: SparkSession,
    data_dir: str,
    max_gap: int = 7,
    readings: DataFrame | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Each city's daily temperatures with short gaps filled in, written as a table, for
    models that need a value for every day (see :func:`fill_gaps`)."""
    path = out_dir or fresh_dir(spark, "daily_series")
    write_table(fill_gaps(present_by_city(spark, data_dir, readings), max_gap), path)
    return spark.read.parquet(path)


def heat_waves_by_city(
    spark: SparkSession,
    data_dir: str,
    min_days: int = 3,
    percent: int = 95,
    readings: DataFrame | None = None,
) -> DataFrame:
    """``country, state, city, start_date, days, max_temp`` of every run of at least
    ``min_days`` consecutive hot days.

    A day is hot if it reaches the city's own threshold: its smallest temperature that at
    least ``percent`` of 100 of its readings do not exceed. A day without a reading ends a
    run.
    """
    city = Window.partitionBy(*CITY)
    # With an order, a window counts equal temperatures together.
    counted = present_by_city(spark, data_dir, readings).select(
        *CITY,
        "reading_date",
        "temp",
        F.count(F.lit(1)).over(city).alias("readings"),
        F.count(F.lit(1)).over(city.orderBy("temp")).alias("not_above"),
    )
    enough = 100 * F.col("not_above") >= percent * F.col("readings")
    hot = counted.withColumn("threshold", F.min(F.when(enough, F.col("temp"))).over(city)).where("temp >= threshold")
    # Along consecutive days, date and number rise together, so their difference names a run.
    run = F.date_sub("reading_date", F.row_number().over(city.orderBy("reading_date")))
    waves = hot.withColumn("run", run).groupBy(*CITY, "run").agg(
        F.min("reading_date").alias("start_date"), F.count(F.lit(1)).alias("days"), F.max("temp").alias("max_temp")
    )
    return waves.where(F.col("days") >= min_days).drop("run")


def suspect_readings(
    spark: SparkSession,
    data_dir: str,
    limit: float = 3.0,
    min_readings: int = 30,
    readings: DataFrame | None = None,
) -> DataFrame:
    """Readings further than ``limit`` standard deviations from the mean of their city in
    the same calendar month of any year: ``country, state, city, reading_date, temp,
    usual_temp, deviation`` (in standard deviations, negative if too cold). Months of a city
    with under ``min_readings`` readings, or without any spread, report nothing."""
    season = Window.partitionBy(*CITY, F.month("reading_date"))
    rows = present_by_city(spark, data_dir, readings).select(
        *CITY,
        "reading_date",
        "temp",
        F.avg("temp").over(season).alias("usual_temp"),
        F.stddev_samp("temp").over(season).alias("spread"),
        F.count(F.lit(1)).over(season).alias("readings"),
    )
    away = F.col("temp") - F.col("usual_temp")
    far = (F.col("readings") >= min_readings) & (F.col("spread") > 0) & (F.abs(away) > limit * F.col("spread"))
    return rows.where(far).select(*CITY, "reading_date", "temp", "usual_temp", (away / F.col("spread")).alias("deviation"))


def daily_temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = 2021,
    around: int = 10,
    readings: DataFrame | None = None,
) -> DataFrame:
    """A forecast for every day of ``year`` and city with earlier readings, beside what was
    then measured: ``country, state, city, day, predicted, usual, actual``.

    ``predicted`` is the mean of the city's earlier readings, of any year, at most ``around``
    days of the year away; without any, it is ``usual``. ``usual`` is their mean in the same
    calendar month, or over all months if that one has none. Only readings before ``year``
    are used for both.
    """
    rows = present(spark, data_dir, readings).select(*CITY, "reading_date", "temp")
    first = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    last = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    # Sums per city and day of the year: few rows, whatever the number of years.
    past = rows.where(F.col("reading_date") < first).groupBy(
        *CITY, F.month("reading_date").alias("month"), F.dayofmonth("reading_date").alias("day_of_month")
    )
    sums = past.agg(F.sum("temp").alias("sum"), F.count(F.lit(1)).alias("n"))
    by_month = Window.partitionBy(*CITY, "month")
    by_city = Window.partitionBy(*CITY)
    means = sums.select(
        *CITY,
        "month",
        "sum",
        "n",
        # 29 February counts as the day after the 28th.
        F.date_add(F.make_date(F.lit(year), "month", F.lit(1)), F.col("day_of_month") - 1).alias("date"),
        (F.sum("sum").over(by_month) / F.sum("n").over(by_month)).alias("month_mean"),
        (F.sum("sum").over(by_city) / F.sum("n").over(by_city)).alias("city_mean"),
    )
    # Every day of the past counts for the days around it; the year's ends meet.
    length = F.datediff(last, first) + 1
    place = F.pmod(F.datediff("date", first) + F.col("step"), length)
    near = means.withColumn("step", F.explode(F.sequence(F.lit(-around), F.lit(around)))).groupBy(
        *CITY, F.date_add(first, place).alias("day")
    )
    near = near.agg((F.sum("sum") / F.sum("n")).alias("predicted"))
    months = means.groupBy(*CITY).agg(
        F.map_from_entries(F.collect_set(F.struct("month", "month_mean"))).alias("months"), F.max("city_mean").alias("city_mean")
    )
    days = months.withColumn("day", F.explode(F.sequence(first, last)))
    usual = F.coalesce(F.try_element_at("months", F.month("day")), "city_mean")
    actual = rows.where(F.col("reading_date").between(first, last)).withColumnsRenamed({"reading_date": "day", "temp": "actual"})
    joined = _join_by_city_day(_join_by_city_day(days.withColumn("usual", usual), near, "predicted"), actual, "actual")
    return joined.select(*CITY, "day", F.coalesce("predicted", "usual").alias("predicted"), "usual", "actual")


def _join_by_city_day(days: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """``days`` with a column of ``other`` for the same city and day; null states match."""
    other = other.select(*[F.col(c).alias(f"other_{c}") for c in [*CITY, "day"]], column)
    same = [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in [*CITY, "day"]]
    return days.join(other, same, "left").drop(*[f"other_{c}" for c in [*CITY, "day"]])


# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------

_PRESENT_SQL = f"{CLASSIFIED_ROWS_SQL}, present AS (SELECT * FROM latest WHERE NOT missing)"

DAILY_SERIES_FILLED_SQL = f"""WITH {_PRESENT_SQL},
steps AS (
    SELECT *, lead(reading_date) OVER city AS next_date, lead(temp) OVER city AS next_temp
    FROM present WINDOW city AS (PARTITION BY country, state, city ORDER BY reading_date)
),
gaps AS (
    SELECT *, unnest(range(1, next_date - reading_date)) AS after FROM steps
    WHERE next_date - reading_date BETWEEN 2 AND 8
)
SELECT country, state, city, reading_date AS day, temp, false AS filled FROM present
UNION ALL
SELECT country, state, city, reading_date + CAST(after AS INTEGER),
       temp + (next_temp - temp) * after / (next_date - reading_date), true
FROM gaps"""

HEAT_WAVES_BY_CITY_SQL = f"""WITH {_PRESENT_SQL},
thresholds AS (
    SELECT country, state, city, min(temp) AS threshold FROM (
        SELECT *, count(*) OVER (PARTITION BY country, state, city ORDER BY temp) AS k,
               count(*) OVER (PARTITION BY country, state, city) AS n FROM present
    ) WHERE 100 * k >= 95 * n GROUP BY country, state, city
),
hot AS (
    SELECT p.* FROM present p JOIN thresholds t
      ON p.country = t.country AND p.state IS NOT DISTINCT FROM t.state AND p.city = t.city
    WHERE p.temp >= t.threshold
),
starts AS (
    SELECT *, reading_date - lag(reading_date) OVER city IS DISTINCT FROM 1 AS is_start
    FROM hot WINDOW city AS (PARTITION BY country, state, city ORDER BY reading_date)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE is_start) OVER (PARTITION BY country, state, city ORDER BY reading_date) AS wave
    FROM starts
)
SELECT country, state, city, min(reading_date) AS start_date, count(*) AS days, max(temp) AS max_temp
FROM numbered GROUP BY country, state, city, wave HAVING count(*) >= 3"""

SUSPECT_READINGS_SQL = f"""WITH {_PRESENT_SQL},
seasons AS (
    SELECT country, state, city, month(reading_date) AS m, avg(temp) AS usual_temp, stddev_samp(temp) AS s, count(*) AS n
    FROM present GROUP BY ALL
)
SELECT p.country, p.state, p.city, p.reading_date, p.temp, s.usual_temp, (p.temp - s.usual_temp) / s.s AS deviation
FROM present p JOIN seasons s ON p.country = s.country AND p.state IS NOT DISTINCT FROM s.state AND p.city = s.city
 AND month(p.reading_date) = s.m
WHERE s.n >= 30 AND s.s > 0 AND abs(p.temp - s.usual_temp) > 3 * s.s"""
