"""Analyses of the current readings: one valid reading per city and day, the latest
delivery winning (:func:`thermolex.plans.readings.current_readings`).

Unless said otherwise, readings marked missing are left out. Every job takes an
optional ``readings`` DataFrame of current readings, such as the stored table kept by
``readings_latest``, so that reports reuse it instead of deduplicating the raw rows
again. A city is identified
by country, state and city as written; a null state equals a null state.

Most jobs aggregate twice: first per (city, period) with sums and counts, which is
where the data shrinks, then over those small rows. Windows only ever run over
aggregated rows or over one city's days, whose number is bounded by the calendar,
not by the data's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolex.functions.readings import is_header
from thermolex.operators.partitioning import gather
from thermolex.operators.rank import top_n_per_group
from thermolex.plans.readings import CLASSIFIED_ROWS_SQL, current_readings
from thermolex.sources.tables import read_city_temps

CITY = ["country", "state", "city"]


def current(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """The current readings: ``readings`` when given (for instance the stored table of
    :func:`thermolex.plans.readings.readings_latest`), else computed from the raw rows."""
    return readings if readings is not None else current_readings(spark, data_dir)


def present(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """Current readings that are not missing."""
    return current(spark, data_dir, readings).where(~F.col("missing"))


def present_by_city(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """Current readings that are not missing, all days of a city in one task, for windows over
    a city's days."""
    table = readings if readings is not None else read_city_temps(spark, data_dir)
    return gather(present(spark, data_dir, readings), table, *CITY)


def _mean_and_days(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(F.avg("temp").alias("avg_temp"), F.count(F.lit(1)).alias("n_days"))


def avg_by_country(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """``country, avg_temp, n_days`` over the current, deduplicated readings."""
    return _mean_and_days(present(spark, data_dir, readings), ["country"])


def avg_by_region_year(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """``region, year, avg_temp, n_days`` by calendar year of the reading."""
    rows = present(spark, data_dir, readings).withColumn("year", F.year("reading_date").cast("int"))
    return _mean_and_days(rows, ["region", "year"]).select("region", "year", "avg_temp", "n_days")


def avg_by_city_year(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """``country, state, city, year, avg_temp, n_days``."""
    rows = present(spark, data_dir, readings).withColumn("year", F.year("reading_date").cast("int"))
    return _mean_and_days(rows, [*CITY, "year"])


def avg_by_city_month(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """``country, state, city, year, month, avg_temp, n_days``."""
    rows = present(spark, data_dir, readings).select(
        *CITY,
        "temp",
        F.year("reading_date").cast("int").alias("year"),
        F.month("reading_date").cast("int").alias("month"),
    )
    return _mean_and_days(rows, [*CITY, "year", "month"])


def city_monthly_climatology(
    spark: SparkSession, data_dir: str, readings: DataFrame | None = None
) -> DataFrame:
    """Each city's seasonal profile: per calendar month (1-12), the mean of all its
    readings in that month over all years, the number of years contributing and the
    number of days. Means weigh readings, not years."""
    rows = present(spark, data_dir, readings).select(
        *CITY, "temp", F.month("reading_date").cast("int").alias("month"), F.year("reading_date").alias("year")
    )
    return rows.groupBy(*CITY, "month").agg(
        F.avg("temp").alias("avg_temp"),
        F.count_distinct("year").alias("years"),
        F.count(F.lit(1)).alias("n_days"),
    )


def city_reading_coverage(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """How completely each city reports: valid and missing days, first and last date
    of any current reading, and valid days over the days of that span."""
    rows = current(spark, data_dir, readings)
    per_city = rows.groupBy(*CITY).agg(
        F.count_if(~F.col("missing")).alias("days_valid"),
        F.count_if(F.col("missing")).alias("days_missing"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return per_city.withColumn("coverage", F.col("days_valid") / span)


def all_missing_cities(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """Cities whose every current reading is the missing sentinel, with their days."""
    per_city = current(spark, data_dir, readings).groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("days"), F.bool_and("missing").alias("all_missing")
    )
    return per_city.where(F.col("all_missing")).select(*CITY, "days")


def region_country_rollup(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """Mean temperature per region and country, per region, and overall.

    Sums and counts are taken per (region, country) first; the rollup then runs over
    those few rows, so the grouping-set expansion never touches raw readings. Means
    are of readings, not of means.
    """
    base = present(spark, data_dir, readings).groupBy("region", "country").agg(
        F.sum("temp").alias("s"), F.count(F.lit(1)).alias("n")
    )
    rolled = base.rollup("region", "country").agg(
        (F.sum("s") / F.sum("n")).alias("avg_temp"), F.sum("n").cast("bigint").alias("n_days"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "country").when(F.col("gid") == 1, "region").otherwise("all")
    return rolled.select(level.alias("level"), "region", "country", "avg_temp", "n_days")


def hottest_cities_per_region(
    spark: SparkSession, data_dir: str, n: int = 3, min_days: int = 30, readings: DataFrame | None = None
) -> DataFrame:
    """The ``n`` warmest cities of each region among those with at least ``min_days``
    readings; ties by country, state (nulls first) and city."""
    per_city = _mean_and_days(present(spark, data_dir, readings), ["region", *CITY]).where(F.col("n_days") >= min_days)
    ranked = top_n_per_group(
        per_city, ["region"], n,
        F.col("avg_temp").desc(), F.col("country").asc(), F.col("state").asc_nulls_first(), F.col("city").asc(),
    )
    return ranked.select("region", F.col("rank").cast("int"), *CITY, "avg_temp")


def city_extremes(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """Hottest and coldest day of each city, each with the earliest date it occurred.

    One aggregation: the maximum of (temp, -day number) picks the hottest value and,
    among equals, the earliest day; the minimum of (temp, day number) does the same
    for the coldest.
    """
    rows = present(spark, data_dir, readings).withColumn("day_no", F.unix_date("reading_date"))
    per_city = rows.groupBy(*CITY).agg(
        F.max(F.struct(F.col("temp"), (-F.col("day_no")).alias("neg_day"))).alias("hi"),
        F.min(F.struct(F.col("temp"), F.col("day_no"))).alias("lo"),
    )
    return per_city.select(
        *CITY,
        F.col("hi.temp").alias("max_temp"), F.date_from_unix_date(-F.col("hi.neg_day")).alias("max_date"),
        F.col("lo.temp").alias("min_temp"), F.date_from_unix_date(F.col("lo.day_no")).alias("min_date"),
    )


def city_yearly_anomaly(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """Each city-year's mean minus the city's mean over all its readings.

    Yearly sums and counts come first; the city totals are a window over those
    yearly rows (at most one per year), so the city mean weighs readings, not years.
    """
    rows = present(spark, data_dir, readings).withColumn("year", F.year("reading_date").cast("int"))
    yearly = rows.groupBy(*CITY, "year").agg(F.sum("temp").alias("s"), F.count(F.lit(1)).alias("n"))
    city = Window.partitionBy(*CITY)
    with_city = yearly.withColumn("city_avg", F.sum("s").over(city) / F.sum("n").over(city))
    avg = F.col("s") / F.col("n")
    anomaly = (avg - F.col("city_avg")).alias("anomaly")
    return with_city.select(*CITY, "year", avg.alias("avg_temp"), "city_avg", anomaly)


def city_warming_trend(
    spark: SparkSession, data_dir: str, min_days: int = 30, min_years: int = 5, readings: DataFrame | None = None
) -> DataFrame:
    """Least-squares slope (degrees per year) of each city's yearly means against the
    year, over years with at least ``min_days`` readings, for cities with at least
    ``min_years`` such years. Each year weighs the same."""
    rows = present(spark, data_dir, readings).withColumn("year", F.year("reading_date").cast("int"))
    yearly = rows.groupBy(*CITY, "year").agg(F.avg("temp").alias("y_avg"), F.count(F.lit(1)).alias("n"))
    qualifying = yearly.where(F.col("n") >= min_days)
    per_city = qualifying.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("years"), F.regr_slope("y_avg", F.col("year").cast("double")).alias("slope")
    )
    return per_city.where(F.col("years") >= min_years)


def temperature_quantiles_by_region(
    spark: SparkSession, data_dir: str, readings: DataFrame | None = None
) -> DataFrame:
    """Exact lower quartile, median and upper quartile of each region's readings.

    The p-quantile is the smallest temperature v with at least p*n readings <= v.
    Readings are first counted per (region, temperature): the number of distinct
    temperatures is bounded by the instrument's resolution, not by the data, so the
    running count per region is a window over a small, fixed number of rows.
    """
    per_value = present(spark, data_dir, readings).groupBy("region", "temp").agg(F.count(F.lit(1)).alias("k"))
    ordered = Window.partitionBy("region").orderBy("temp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("region")
    cum = per_value.withColumn("cum", F.sum("k").over(ordered)).withColumn("n", F.sum("k").over(whole))

    def quantile(p: float):
        return F.min(F.when(F.col("cum") >= F.lit(p) * F.col("n"), F.col("temp")))

    return cum.groupBy("region").agg(
        quantile(0.25).alias("p25"), quantile(0.5).alias("p50"), quantile(0.75).alias("p75"),
        F.max("n").cast("bigint").alias("n_days"),
    )


def reading_gaps_by_city(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """Longest run of days without a usable reading between each city's first and last
    reading, with its first day (the earliest among equal runs).

    A window over one city's reading days (one row per day at most) pairs each day
    with the next; the widest step is the longest gap.
    """
    days = present_by_city(spark, data_dir, readings).select(*CITY, "reading_date")
    by_day = Window.partitionBy(*CITY).orderBy("reading_date")
    steps = days.withColumn("next_date", F.lead("reading_date").over(by_day))
    gap = F.datediff("next_date", "reading_date") - 1
    steps = steps.withColumn("gap", gap).withColumn("gap_start_no", F.unix_date("reading_date") + 1)
    per_city = steps.groupBy(*CITY).agg(
        F.max(F.when(F.col("gap") > 0, F.struct(F.col("gap"), (-F.col("gap_start_no")).alias("neg_start")))).alias("g")
    )
    return per_city.select(
        *CITY,
        F.coalesce(F.col("g.gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
        F.date_from_unix_date(-F.col("g.neg_start")).alias("gap_start"),
    )


def approx_median_by_city(
    spark: SparkSession, data_dir: str, accuracy: int = 10000, readings: DataFrame | None = None
) -> DataFrame:
    """Approximate median per city (rank error at most n/``accuracy``) with the exact
    number of readings. The quantile sketch is mergeable, so it aggregates partially
    in every task like a sum."""
    return present(spark, data_dir, readings).groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("n_days"), F.percentile_approx("temp", 0.5, accuracy).alias("median_temp")
    )


def approx_distinct_cities_by_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct city names per country from the raw rows (case and
    spacing make different names), by a HyperLogLog++ sketch per country."""
    rows = read_city_temps(spark, data_dir).where(~is_header(F.col("region")))
    return rows.groupBy("country").agg(F.approx_count_distinct("city", rsd).cast("double").alias("cities"))


# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------

_PRESENT_SQL = f"{CLASSIFIED_ROWS_SQL},\npresent AS (SELECT * FROM latest WHERE NOT missing)"

AVG_BY_COUNTRY_SQL = f"""WITH {_PRESENT_SQL}
SELECT country, avg(temp) AS avg_temp, count(*) AS n_days FROM present GROUP BY country"""

AVG_BY_REGION_YEAR_SQL = f"""WITH {_PRESENT_SQL}
SELECT region, CAST(year(reading_date) AS INTEGER) AS year, avg(temp) AS avg_temp, count(*) AS n_days
FROM present GROUP BY region, year(reading_date)"""

AVG_BY_CITY_YEAR_SQL = f"""WITH {_PRESENT_SQL}
SELECT country, state, city, CAST(year(reading_date) AS INTEGER) AS year, avg(temp) AS avg_temp, count(*) AS n_days
FROM present GROUP BY country, state, city, year(reading_date)"""

AVG_BY_CITY_MONTH_SQL = f"""WITH {_PRESENT_SQL}
SELECT country, state, city, CAST(year(reading_date) AS INTEGER) AS year,
       CAST(month(reading_date) AS INTEGER) AS month, avg(temp) AS avg_temp, count(*) AS n_days
FROM present GROUP BY country, state, city, year(reading_date), month(reading_date)"""

CITY_MONTHLY_CLIMATOLOGY_SQL = f"""WITH {_PRESENT_SQL}
SELECT country, state, city, CAST(month(reading_date) AS INTEGER) AS month, avg(temp) AS avg_temp,
       count(DISTINCT year(reading_date)) AS years, count(*) AS n_days
FROM present GROUP BY country, state, city, month(reading_date)"""

CITY_READING_COVERAGE_SQL = f"""WITH {CLASSIFIED_ROWS_SQL}
SELECT country, state, city,
       count(*) FILTER (WHERE NOT missing) AS days_valid,
       count(*) FILTER (WHERE missing) AS days_missing,
       min(reading_date) AS first_date, max(reading_date) AS last_date,
       count(*) FILTER (WHERE NOT missing) / (max(reading_date) - min(reading_date) + 1) AS coverage
FROM latest GROUP BY country, state, city"""

ALL_MISSING_CITIES_SQL = f"""WITH {CLASSIFIED_ROWS_SQL}
SELECT country, state, city, count(*) AS days FROM latest
GROUP BY country, state, city HAVING bool_and(missing)"""

REGION_COUNTRY_ROLLUP_SQL = f"""WITH {_PRESENT_SQL}
SELECT 'country' AS level, region, country, avg(temp) AS avg_temp, count(*) AS n_days
FROM present GROUP BY region, country
UNION ALL
SELECT 'region', region, NULL, avg(temp), count(*) FROM present GROUP BY region
UNION ALL
SELECT 'all', NULL, NULL, avg(temp), count(*) FROM present"""

HOTTEST_CITIES_PER_REGION_SQL = f"""WITH {_PRESENT_SQL},
per_city AS (
    SELECT region, country, state, city, avg(temp) AS avg_temp FROM present
    GROUP BY region, country, state, city HAVING count(*) >= 30
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY region ORDER BY avg_temp DESC, country, state NULLS FIRST, city) AS rank
    FROM per_city
)
SELECT region, CAST(rank AS INTEGER) AS rank, country, state, city, avg_temp FROM ranked WHERE rank <= 3"""

CITY_EXTREMES_SQL = f"""WITH {_PRESENT_SQL}
SELECT country, state, city,
       max(temp) AS max_temp, arg_min(reading_date, (-temp, reading_date)) AS max_date,
       min(temp) AS min_temp, arg_min(reading_date, (temp, reading_date)) AS min_date
FROM present GROUP BY country, state, city"""

CITY_YEARLY_ANOMALY_SQL = f"""WITH {_PRESENT_SQL},
yearly AS (
    SELECT country, state, city, CAST(year(reading_date) AS INTEGER) AS year, sum(temp) AS s, count(*) AS n
    FROM present GROUP BY country, state, city, year(reading_date)
),
with_city AS (
    SELECT *, sum(s) OVER (PARTITION BY country, state, city) / sum(n) OVER (PARTITION BY country, state, city)
        AS city_avg
    FROM yearly
)
SELECT country, state, city, year, s / n AS avg_temp, city_avg, s / n - city_avg AS anomaly FROM with_city"""

CITY_WARMING_TREND_SQL = f"""WITH {_PRESENT_SQL},
yearly AS (
    SELECT country, state, city, year(reading_date) AS year, avg(temp) AS y_avg
    FROM present GROUP BY country, state, city, year(reading_date) HAVING count(*) >= 30
)
SELECT country, state, city, count(*) AS years, regr_slope(y_avg, CAST(year AS DOUBLE)) AS slope
FROM yearly GROUP BY country, state, city HAVING count(*) >= 5"""

TEMPERATURE_QUANTILES_BY_REGION_SQL = f"""WITH {_PRESENT_SQL},
ranked AS (
    SELECT region, temp,
           count(*) OVER (PARTITION BY region ORDER BY temp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
           count(*) OVER (PARTITION BY region) AS n
    FROM present
)
SELECT region,
       min(temp) FILTER (WHERE le >= 0.25 * n) AS p25,
       min(temp) FILTER (WHERE le >= 0.5 * n) AS p50,
       min(temp) FILTER (WHERE le >= 0.75 * n) AS p75,
       max(n) AS n_days
FROM ranked GROUP BY region"""

READING_GAPS_BY_CITY_SQL = f"""WITH {_PRESENT_SQL},
steps AS (
    SELECT country, state, city, reading_date,
           lead(reading_date) OVER (PARTITION BY country, state, city ORDER BY reading_date) - reading_date - 1 AS gap
    FROM present
)
SELECT country, state, city,
       CAST(coalesce(max(gap) FILTER (WHERE gap > 0), 0) AS INTEGER) AS longest_gap_days,
       arg_min(reading_date + 1, (-gap, reading_date)) FILTER (WHERE gap > 0) AS gap_start
FROM steps GROUP BY country, state, city"""
