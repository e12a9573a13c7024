"""Jobs about the cities themselves: one proper name for each, and groups of similar climate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolex.functions.readings import is_header
from thermolex.plans.analytics import CITY, present
from thermolex.session import fresh_dir
from thermolex.sources.delimited import write_table
from thermolex.sources.tables import read_city_temps

# --- proper names -------------------------------------------------------------------------


def name_repairs(city_temps: DataFrame) -> DataFrame:
    """``country, state, city, proper_city, cnt`` for every spelling of a city that is not
    its proper name.

    Within a country and state, spellings that differ only in case or surrounding white
    space name one city. Its proper name is the spelling with the most rows, then the
    shortest, then the greatest in byte order. Rows are counted per spelling first, so a
    city's window holds its spellings only.
    """
    spellings = city_temps.where(~is_header(F.col("region"))).groupBy(*CITY).agg(F.count(F.lit(1)).alias("cnt"))
    same_city = F.lower(F.regexp_replace("city", r"(?U)^\s+|\s+$", ""))
    best_first = Window.partitionBy("country", "state", same_city).orderBy(F.desc("cnt"), F.length("city"), F.desc("city"))
    named = spellings.withColumn("proper_city", F.first("city").over(best_first))
    return named.where("city != proper_city").select(*CITY, "proper_city", "cnt")


def with_proper_names(city_temps: DataFrame, repairs: DataFrame) -> DataFrame:
    """The rows with proper city names, everything else unchanged. Only spellings to repair
    are looked up; Spark broadcasts them while they are few."""
    found = repairs.select(F.col("country").alias("_country"), F.col("state").alias("_state"), F.col("city").alias("_city"), "proper_city")
    same = (
        (F.col("country") == F.col("_country")) & F.col("state").eqNullSafe(F.col("_state")) & (F.col("city") == F.col("_city"))
    )
    joined = city_temps.join(found, same & ~is_header(F.col("region")), "left")
    return joined.withColumn("city", F.coalesce("proper_city", "city")).select(*city_temps.columns)


def city_name_repairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finds spellings that split a city into several, writes all delivered rows with proper
    names as a table (``readings`` in the output folder) and returns the repairs."""
    base = out_dir or fresh_dir(spark, "city_name_repairs")
    rows = read_city_temps(spark, data_dir)
    write_table(name_repairs(rows), f"{base}/repairs")
    repairs = spark.read.parquet(f"{base}/repairs")
    write_table(with_proper_names(rows, repairs), f"{base}/readings")
    return repairs


# --- climate groups -----------------------------------------------------------------------


def city_profiles(readings: DataFrame) -> DataFrame:
    """``country, state, city, profile``: each city's mean temperature in the twelve calendar
    months, over all years. Cities without a reading in some month are left out."""
    month = F.month("reading_date")
    means = [F.avg(F.when(month == m, F.col("temp"))).alias(f"m{m}") for m in range(1, 13)]
    names = [f"m{m}" for m in range(1, 13)]
    return readings.groupBy(*CITY).agg(*means).dropna(subset=names).select(*CITY, F.array(*names).alias("profile"))


def _distance(centre: list[float]) -> Column:
    squares = F.zip_with("profile", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _assigned(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Adds ``group``, the number of the nearest centre, and ``distance`` to it."""
    nearest = F.array_min(F.array(*[F.struct(_distance(c).alias("d"), F.lit(i).alias("g")) for i, c in enumerate(centres)]))
    return profiles.withColumn("nearest", nearest).select(
        *profiles.columns, F.col("nearest.g").alias("group"), F.col("nearest.d").alias("distance")
    )


def _farthest(profiles: DataFrame, centres: list[list[float]]) -> tuple[float, list[float]]:
    """The largest distance of a profile to its nearest centre, and that profile."""
    row = _assigned(profiles, centres).agg(F.max(F.struct("distance", "profile")).alias("far")).first()
    return row.far.distance, row.far.profile


def settled_groups(profiles: DataFrame, k: int) -> DataFrame:
    """Splits profiles into ``k`` groups, each around the mean of its members, such that
    every profile is nearest to the centre of its own group: ``group`` and ``distance``.

    Starts from profiles far apart and moves each centre to its group's mean until none
    moves. A group that loses all members starts again from the profile that lies worst.
    With fewer than ``k`` different profiles, each of them is a group. Only the centres come
    to the driver.
    """
    first = profiles.agg(F.min("profile").alias("profile")).first().profile
    if first is None:
        return _assigned(profiles, [[0.0] * 12])
    centres = [first]
    while len(centres) < k:
        away, profile = _farthest(profiles, centres)
        if away == 0:
            break
        centres.append(profile)
    while True:
        means = [F.avg(F.col("profile")[m]).alias(f"m{m}") for m in range(12)]
        rows = _assigned(profiles, centres).groupBy("group").agg(*means).collect()
        found = {r.group: [r[f"m{m}"] for m in range(12)] for r in rows}
        moved = [found.get(i, centre) for i, centre in enumerate(centres)]
        for i in set(range(len(centres))) - set(found):
            moved[i] = _farthest(profiles, [moved[j] for j in found])[1]
        # Means of the same members may differ in their last digits from run to run.
        if all(abs(a - b) < 1e-9 for old, new in zip(centres, moved) for a, b in zip(old, new)):
            return _assigned(profiles, moved)
        centres = moved


def city_climate_groups(
    spark: SparkSession, data_dir: str, k: int = 7, readings: DataFrame | None = None
) -> DataFrame:
    """Groups cities with a similar course of temperatures over the year: ``country, state,
    city, group, distance`` (to the mean profile of the group)."""
    profiles = city_profiles(present(spark, data_dir, readings)).checkpoint()
    return settled_groups(profiles, k).drop("profile")


# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------

CITY_NAME_REPAIRS_SQL = r"""WITH spellings AS (
    SELECT country, state, city, count(*) AS cnt, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS same
    FROM city_temps WHERE region IS DISTINCT FROM 'Region' GROUP BY country, state, city
),
named AS (
    SELECT *, first_value(city) OVER (
        PARTITION BY country, state, same ORDER BY cnt DESC, length(city), city DESC) AS proper_city
    FROM spellings
)
SELECT country, state, city, proper_city, cnt FROM named WHERE city <> proper_city"""
