"""Joins of the delivered readings with the country/capital lookup.

The lookup (``capital_list``) is small, and Spark broadcasts it where its size is under the
session's threshold; everything that touches the readings is a semi join, an inner join against distinct names, or an
aggregate followed by a join of two small results, so readings are never shuffled
to meet the lookup.

Three meanings of "the capital's temperature" are kept apart on purpose:

* ``capital_avg_exact`` matches a reading on country *and* city;
* ``capital_avg_by_name`` / ``capital_avg_broadcast`` / ``capital_report`` match on
  the city name alone, so namesakes in other countries match too;
* ``country_avg_with_capital`` averages the whole country and labels it with the
  capital of a scrubbed lookup, losing countries whose names hold spaces or
  punctuation.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolex.functions.formatting import capital_sentence, key_label, scrub_key
from thermolex.functions.readings import SENTINEL, is_header, parse_int, parse_number
from thermolex.operators.aggregate import Policy, mean_by
from thermolex.plans.temperature import DELIVERED_ROWS_SQL, delivered_rows
from thermolex.session import fresh_dir
from thermolex.sources.delimited import READINGS_CSV_SCHEMA, read_capitals_csv, write_table, write_tsv
from thermolex.sources.tables import read_capital_list, read_city_temps

log = logging.getLogger(__name__)

DEFAULT_MIN_YEAR = 2000


def lookup_rows(capital_list: DataFrame) -> DataFrame:
    """Lookup rows that name a capital."""
    return capital_list.where(F.col("capital").isNotNull())


def capital_names(capital_list: DataFrame) -> DataFrame:
    """The distinct capital names, as column ``city`` for joining readings."""
    return lookup_rows(capital_list).select(F.col("capital").alias("city")).distinct()


def valid_t():
    t = F.col("t")
    return t.isNotNull() & (t != F.lit(SENTINEL))


def capital_avg_exact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean of each country's own capital, matched on country and city together, with
    ``-99`` averaged in. Writes ``country, city<TAB>mean`` lines.

    The two inputs are read as separate sources with their own layouts; the lookup
    only filters (a semi join), so repeated lookup rows never repeat readings.
    """
    readings = delivered_rows(read_city_temps(spark, data_dir))
    pairs = lookup_rows(read_capital_list(spark, data_dir)).select(
        F.col("country").alias("c_country"), F.col("capital").alias("c_city")
    ).distinct()
    matched = readings.join(
        pairs,
        (readings["country"] == F.col("c_country")) & (readings["city"] == F.col("c_city")),
        "left_semi",
    )
    means = mean_by(matched, ["country", "city"], F.col("t"), Policy.KEEP_SENTINEL)
    means = means.select("country", "city", "avg_temp")
    # The result is one row per capital: pin it once so the file and the returned rows agree.
    means = means.checkpoint()
    path = out_dir or fresh_dir(spark, "capital_avg_exact")
    write_tsv(means.orderBy("country", "city").select(key_label(F.col("country"), F.col("city")), "avg_temp"), path)
    return means


def capital_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean of each country's own capital (country and city matched together,
    drop policy): ``country, capital, year, avg_temp, n_rows``. Rows whose year is not a
    whole number are left out."""
    readings = delivered_rows(read_city_temps(spark, data_dir)).where(valid_t())
    pairs = lookup_rows(read_capital_list(spark, data_dir)).select("country", F.col("capital").alias("city")).distinct()
    matched = readings.join(pairs, ["country", "city"], "left_semi")
    yearly = matched.withColumn("year_int", parse_int(F.col("year"))).where(F.col("year_int").isNotNull())
    means = yearly.groupBy("country", "city", "year_int").agg(
        F.avg("t").alias("avg_temp"), F.count(F.lit(1)).alias("n_rows")
    )
    return means.select(
        "country", F.col("city").alias("capital"), F.col("year_int").alias("year"), "avg_temp", "n_rows"
    )


def country_avg_with_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each whole country (zero-fill policy), labelled with its capital.

    Countries are averaged first (one row per country) and only then joined, to a
    lookup whose fields keep just ASCII letters, digits and commas. Every matching
    lookup row gives an output row.
    """
    readings = delivered_rows(read_city_temps(spark, data_dir))
    means = mean_by(readings, ["country"], F.col("t"), Policy.ZERO_FILL)
    lookup = lookup_rows(read_capital_list(spark, data_dir)).select(
        scrub_key(F.col("country")).alias("l_country"), scrub_key(F.col("capital")).alias("capital")
    )
    joined = means.join(lookup, means["country"] == F.col("l_country"), "inner")
    return joined.select("country", "avg_temp", "capital")


def capital_avg_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every city bearing the name of any capital, per city and country.

    An inner join against the distinct capital names: each reading meets at most one
    name, so shared or repeated lookup names never repeat readings.
    """
    readings = delivered_rows(read_city_temps(spark, data_dir)).where(valid_t())
    names = capital_names(read_capital_list(spark, data_dir))
    joined = readings.join(names, "city", "inner")
    return mean_by(joined, ["city", "country"], F.col("t"), Policy.DROP).select("city", "country", "avg_temp")


def capital_avg_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same result as :func:`capital_avg_by_name`, filtering readings against the
    broadcast set of capital names (a broadcast left-semi join, no shuffle of the
    readings before the aggregate)."""
    readings = delivered_rows(read_city_temps(spark, data_dir)).where(valid_t())
    names = capital_names(read_capital_list(spark, data_dir))
    kept = readings.join(names, "city", "left_semi")
    return mean_by(kept, ["city", "country"], F.col("t"), Policy.DROP).select("city", "country", "avg_temp")


def capital_report_rows(readings: DataFrame, capital_list: DataFrame, min_year: int) -> DataFrame:
    """``city, country, avg_temp``: capital-named cities from ``min_year`` on."""
    rows = delivered_rows(readings).where(valid_t())
    rows = rows.where(parse_int(F.col("year")) >= F.lit(min_year))
    kept = rows.join(capital_names(capital_list), "city", "left_semi")
    return mean_by(kept, ["city", "country"], F.col("t"), Policy.DROP).select("city", "country", "avg_temp")


def capital_report(spark: SparkSession, data_dir: str, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Mean since ``min_year`` of every capital-named city, with one sentence per row:
    ``<city> is the capital of <country> and its average temperature is <mean>``."""
    means = capital_report_rows(read_city_temps(spark, data_dir), read_capital_list(spark, data_dir), min_year)
    return means.withColumn("output", capital_sentence(F.col("city"), F.col("country"), F.col("avg_temp")))


def capitals_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup pairs (country, capital) with no usable reading of that city in that
    country.

    Readings are first reduced to the lookup pairs they match (a broadcast semi
    join and a distinct, at most one row per lookup pair); the anti join then runs
    between two lookup-sized sets.
    """
    pairs = lookup_rows(read_capital_list(spark, data_dir)).select("country", "capital").distinct()
    readings = delivered_rows(read_city_temps(spark, data_dir)).where(valid_t())
    probe = pairs.select(F.col("country").alias("p_country"), F.col("capital").alias("p_capital"))
    reported = (
        readings.join(
            probe,
            (readings["country"] == F.col("p_country")) & (readings["city"] == F.col("p_capital")),
            "inner",
        )
        .select("p_country", "p_capital")
        .distinct()
    )
    missing = pairs.join(
        reported,
        (pairs["country"] == F.col("p_country")) & (pairs["capital"] == F.col("p_capital")),
        "left_anti",
    )
    return missing.select("country", "capital")


def countries_without_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading countries that no lookup row with a capital names, with their row
    counts (counted first, one row per country, then anti-joined)."""
    readings = read_city_temps(spark, data_dir).where(~is_header(F.col("region")))
    per_country = readings.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))
    named = lookup_rows(read_capital_list(spark, data_dir)).select("country").distinct()
    return per_country.join(named, "country", "left_anti").select("country", "n_rows")


def namesake_capital_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading cities that bear a capital's name in another country, where the lookup
    does not make that city the capital of its own country: ``country, city,
    capital_of``."""
    lookup = lookup_rows(read_capital_list(spark, data_dir)).select("country", "capital").distinct()
    cities = (
        read_city_temps(spark, data_dir)
        .where(~is_header(F.col("region")))
        .join(lookup.select(F.col("capital").alias("city")).distinct(), "city", "left_semi")
        .select("country", "city")
        .distinct()
    )
    named = lookup.select(F.col("country").alias("capital_of"), F.col("capital").alias("city"))
    candidates = cities.join(named, "city", "inner").where(F.col("country") != F.col("capital_of"))
    own = lookup.select(F.col("country").alias("o_country"), F.col("capital").alias("o_city"))
    result = candidates.join(
        own,
        (candidates["country"] == F.col("o_country")) & (candidates["city"] == F.col("o_city")),
        "left_anti",
    )
    return result.select("country", "city", "capital_of").distinct()


def capital_vs_country_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup capital's mean next to its whole country's mean (drop policy).

    One scan and one aggregation per (country, city) holding sums and counts; the
    country totals are a window over those per-city rows (a country's cities, not its
    readings), and the lookup pairs then pick the capitals through a checked
    broadcast join.
    """
    readings = delivered_rows(read_city_temps(spark, data_dir)).where(valid_t())
    per_city = readings.groupBy("country", "city").agg(F.sum("t").alias("s"), F.count("t").alias("n"))
    country = Window.partitionBy("country")
    with_country = per_city.withColumn("country_avg", F.sum("s").over(country) / F.sum("n").over(country))
    pairs = lookup_rows(read_capital_list(spark, data_dir)).select("country", F.col("capital").alias("city")).distinct()
    capitals = with_country.join(pairs, ["country", "city"], "inner")
    capital_avg = F.col("s") / F.col("n")
    return capitals.select(
        "country", F.col("city").alias("capital"), capital_avg.alias("capital_avg"), "country_avg",
        (capital_avg - F.col("country_avg")).alias("diff"),
    )


def capital_means_from_files(spark: SparkSession, readings_path: str, lookup_path: str) -> DataFrame:
    """Mean temperature of each listed capital from delivered text files: a quoted CSV
    lookup, and comma-separated readings whose fields are taken by position. ``skipped``
    counts the capital's rows without a number; capitals without readings have a row."""
    lookup = read_capitals_csv(spark, lookup_path)
    header = (F.col("country") == "country") & (F.col("capital") == "capital")
    capitals = lookup.where(~F.coalesce(header, F.lit(False)) & F.col("country").isNotNull() & (F.col("capital") != ""))
    fields = F.from_csv("value", F.lit(READINGS_CSV_SCHEMA), {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    rows = spark.read.text(readings_path).select(fields.alias("f")).select("f.*").where("region is distinct from 'Region'")
    means = rows.groupBy("country", F.col("city").alias("capital")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(parse_number(F.col("avg_temperature")).isNull()).alias("skipped"),
        F.avg(parse_number(F.col("avg_temperature"))).alias("avg_temp"),
    )
    joined = capitals.select("country", "capital").distinct().join(means, ["country", "capital"], "left")
    return joined.fillna(0, ["readings", "skipped"])


def capital_list_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates the lookup: trims both fields, drops the header line and rows without
    a capital, keeps one row per (country, capital), and counts each country's
    distinct capitals so that countries listed with several stand out.

    Writes the cleaned lookup as a table and the dropped rows, with a reason
    (``header``, ``no_capital`` or ``repeat``), as a side table.
    """
    base = out_dir or fresh_dir(spark, "capital_list_clean")
    bare = lambda c: F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    raw = read_capital_list(spark, data_dir).withColumns({"_country": bare("country"), "_capital": bare("capital")})
    copy = F.row_number().over(Window.partitionBy("_country", "_capital").orderBy("country", "capital"))
    reason = (
        F.when((F.col("_country") == "country") & (F.col("_capital") == "capital"), F.lit("header"))
        .when(F.col("_capital").isNull() | (F.col("_capital") == ""), F.lit("no_capital"))
        .when(F.col("copy") > 1, F.lit("repeat"))
    )
    tagged = raw.withColumn("copy", copy).withColumn("reason", reason)
    kept = tagged.where("reason is null").select(F.col("_country").alias("country"), F.col("_capital").alias("capital"))
    dropped = tagged.where("reason is not null").select("country", "capital", "reason")
    per_country = kept.groupBy("country").agg(F.count(F.lit(1)).alias("capitals"))
    clean = kept.join(per_country, "country", "inner").select("country", "capital", "capitals")
    write_table(clean, f"{base}/clean")
    write_table(dropped, f"{base}/dropped")
    return spark.read.parquet(f"{base}/clean")


# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------

_VALID = "t IS NOT NULL AND t <> -99"
_LOOKUP = "lookup AS (SELECT country, capital FROM capital_list WHERE capital IS NOT NULL)"

CAPITAL_AVG_EXACT_SQL = f"""WITH {DELIVERED_ROWS_SQL}, {_LOOKUP}
SELECT country, city, avg(t) AS avg_temp FROM delivered d
WHERE t IS NOT NULL AND EXISTS (SELECT 1 FROM lookup l WHERE l.country = d.country AND l.capital = d.city)
GROUP BY country, city"""

COUNTRY_AVG_WITH_CAPITAL_SQL = f"""WITH {DELIVERED_ROWS_SQL},
means AS (
    SELECT country, avg(CASE WHEN coalesce(t, 0.0) <> -99 THEN coalesce(t, 0.0) END) AS avg_temp
    FROM delivered GROUP BY country
),
scrubbed AS (
    SELECT regexp_replace(country, '[^a-zA-Z0-9,]', '', 'g') AS l_country,
           regexp_replace(capital, '[^a-zA-Z0-9,]', '', 'g') AS capital
    FROM capital_list WHERE capital IS NOT NULL
)
SELECT m.country, m.avg_temp, s.capital FROM means m JOIN scrubbed s ON m.country = s.l_country"""

CAPITAL_YEARLY_MEANS_SQL = f"""WITH {DELIVERED_ROWS_SQL}, {_LOOKUP}
SELECT country, city AS capital, y AS year, avg(t) AS avg_temp, count(*) AS n_rows FROM delivered d
WHERE {_VALID} AND y IS NOT NULL
  AND EXISTS (SELECT 1 FROM lookup l WHERE l.country = d.country AND l.capital = d.city)
GROUP BY country, city, y"""

CAPITAL_AVG_BY_NAME_SQL = f"""WITH {DELIVERED_ROWS_SQL}, {_LOOKUP}
SELECT city, country, avg(t) AS avg_temp FROM delivered
WHERE {_VALID} AND city IN (SELECT capital FROM lookup)
GROUP BY city, country"""

CAPITAL_AVG_BROADCAST_SQL = CAPITAL_AVG_BY_NAME_SQL

CAPITAL_REPORT_SQL = f"""WITH {DELIVERED_ROWS_SQL}, {_LOOKUP},
means AS (
    SELECT city, country, avg(t) AS avg_temp FROM delivered
    WHERE {_VALID} AND y >= 2000 AND city IN (SELECT capital FROM lookup)
    GROUP BY city, country
)
SELECT city, country, avg_temp,
       city || ' is the capital of ' || country || ' and its average temperature is ' || CAST(avg_temp AS VARCHAR)
           AS output
FROM means"""

CAPITALS_WITHOUT_READINGS_SQL = f"""WITH {DELIVERED_ROWS_SQL}, {_LOOKUP}
SELECT DISTINCT country, capital FROM lookup l
WHERE NOT EXISTS (
    SELECT 1 FROM delivered d
    WHERE d.country = l.country AND d.city = l.capital AND d.t IS NOT NULL AND d.t <> -99
)"""

COUNTRIES_WITHOUT_CAPITAL_SQL = f"""WITH {_LOOKUP}
SELECT country, count(*) AS n_rows FROM city_temps
WHERE region IS DISTINCT FROM 'Region' AND country NOT IN (SELECT country FROM lookup)
GROUP BY country"""

NAMESAKE_CAPITAL_CITIES_SQL = f"""WITH {_LOOKUP},
cities AS (SELECT DISTINCT country, city FROM city_temps WHERE region IS DISTINCT FROM 'Region')
SELECT DISTINCT c.country, c.city, l.country AS capital_of
FROM cities c JOIN lookup l ON c.city = l.capital
WHERE c.country <> l.country
  AND NOT EXISTS (SELECT 1 FROM lookup o WHERE o.country = c.country AND o.capital = c.city)"""

CAPITAL_VS_COUNTRY_MEAN_SQL = f"""WITH {DELIVERED_ROWS_SQL}, {_LOOKUP},
kept AS (SELECT * FROM delivered WHERE {_VALID}),
country_means AS (SELECT country, avg(t) AS country_avg FROM kept GROUP BY country),
capital_means AS (
    SELECT l.country, l.capital, avg(k.t) AS capital_avg
    FROM (SELECT DISTINCT country, capital FROM lookup) l
    JOIN kept k ON k.country = l.country AND k.city = l.capital
    GROUP BY l.country, l.capital
)
SELECT c.country, c.capital, c.capital_avg, m.country_avg, c.capital_avg - m.country_avg AS diff
FROM capital_means c JOIN country_means m ON c.country = m.country"""

CAPITAL_LIST_CLEAN_SQL = """WITH
trimmed AS (SELECT trim(country) AS country, trim(capital) AS capital FROM capital_list),
kept AS (
    SELECT DISTINCT country, capital FROM trimmed
    WHERE NOT (country = 'country' AND capital = 'capital') AND capital IS NOT NULL AND capital <> ''
)
SELECT country, capital, count(*) OVER (PARTITION BY country) AS capitals FROM kept"""

CAPITAL_MEANS_FROM_FILES_SQL = f"""WITH {DELIVERED_ROWS_SQL},
means AS (
    SELECT country, city, count(*) AS readings, count(*) FILTER (WHERE t IS NULL) AS skipped, avg(t) AS avg_temp
    FROM delivered GROUP BY ALL
),
listed AS (
    SELECT DISTINCT country, capital FROM capital_list
    WHERE capital <> '' AND NOT (country = 'country' AND capital = 'capital')
)
SELECT l.country, l.capital, coalesce(readings, 0) AS readings, coalesce(skipped, 0) AS skipped, avg_temp
FROM listed l LEFT JOIN means m ON l.country = m.country AND l.capital = m.city"""
