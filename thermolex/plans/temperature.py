"""Temperature means over the raw delivered readings (``city_temps``).

These jobs read every non-header row as delivered, repeats and re-deliveries
included, and differ in how missing readings are treated (see
:class:`thermolex.operators.aggregate.Policy`): the ``-99`` sentinel and unparsable
text can be dropped, averaged in, or counted as zero.

Parameters default to region ``Asia`` and country ``Spain``; pass others to report on
other keys.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from thermolex.functions.readings import SENTINEL, is_header, parse_int, parse_number
from thermolex.operators.aggregate import Policy, mean_by
from thermolex.session import fresh_dir
from thermolex.sources.delimited import read_readings_csv, read_tsv, write_tsv
from thermolex.sources.tables import read_city_temps

log = logging.getLogger(__name__)

DEFAULT_REGION = "Asia"
DEFAULT_COUNTRY = "Spain"


def delivered_rows(city_temps: DataFrame) -> DataFrame:
    """Non-header rows with ``t``, the parsed temperature (null when unparsable)."""
    return city_temps.where(~is_header(F.col("region"))).withColumn("t", parse_number(F.col("avg_temperature")))


def _t() -> Column:
    return F.col("t")


def _write_with_diagnostics(
    spark: SparkSession, means: DataFrame, observation: Observation, path: str, schema: str, order: list[Column]
) -> DataFrame:
    """Writes ``key<TAB>mean`` lines, logs the observed diagnostics, returns the read-back."""
    write_tsv(means.orderBy(*order), path)
    log.info("diagnostics %s: %s", path, observed_metrics(observation))
    return read_tsv(spark, path, schema)


def observed_metrics(observation: Observation) -> dict:
    """The metrics an observation collected, or an empty dict when the observed part of
    the plan was pruned away at run time (an input with no rows records nothing)."""
    try:
        return dict(observation.get)
    except Exception:
        return {}


# --- per region ---------------------------------------------------------------------------


def region_means(city_temps: DataFrame, policy: Policy = Policy.DROP) -> DataFrame:
    """``region, avg_temp`` under a policy."""
    return mean_by(delivered_rows(city_temps), ["region"], _t(), policy)


def avg_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per region, leaving out missing and unparsable readings."""
    return region_means(read_city_temps(spark, data_dir), Policy.DROP)


def avg_by_region_from_csv(spark: SparkSession, path: str, policy: Policy = Policy.DROP) -> DataFrame:
    """Mean per region straight from delivered readings CSV files (a file, folder or
    glob), read by position with every field as text."""
    return region_means(read_readings_csv(spark, path), policy)


def avg_by_region_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per region, unparsable readings counted as zero and sentinels skipped."""
    return region_means(read_city_temps(spark, data_dir), Policy.ZERO_FILL)


def avg_by_region_keep_sentinel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean per region with ``-99`` averaged in, written as ``region<TAB>mean`` lines.

    Counts the rows skipped as unparsable (header rows included, since their
    temperature field is a title) as a diagnostic of the job.
    """
    path = out_dir or fresh_dir(spark, "avg_by_region_keep_sentinel")
    obs = Observation("avg_by_region_keep_sentinel")
    rows = (
        read_city_temps(spark, data_dir)
        .withColumn("t", parse_number(F.col("avg_temperature")))
        .observe(obs, F.count_if(_t().isNull()).alias("unparsable_rows"))
        .where(~is_header(F.col("region")))
    )
    means = mean_by(rows, ["region"], _t(), Policy.KEEP_SENTINEL)
    return _write_with_diagnostics(spark, means, obs, path, "region string, avg_temp double", [F.col("region")])


# --- per year within one region -------------------------------------------------------


def year_rows(city_temps: DataFrame, region: str) -> DataFrame:
    """Rows of one region with an integer ``year_int``; rows whose year does not parse
    are left out (malformed years such as ``201`` stay as written)."""
    rows = delivered_rows(city_temps.where(F.col("region") == region))
    return rows.withColumn("year_int", parse_int(F.col("year"))).where(F.col("year_int").isNotNull())


def year_means(city_temps: DataFrame, region: str, policy: Policy) -> DataFrame:
    means = mean_by(year_rows(city_temps, region), ["year_int"], _t(), policy)
    return means.select(F.col("year_int").alias("year"), "avg_temp")


def avg_by_year(spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Mean per year within one region, leaving out missing readings."""
    return year_means(read_city_temps(spark, data_dir), region, Policy.DROP)


def avg_by_year_zero_fill(spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Mean per year within one region, unparsable counted as zero, latest year first."""
    return year_means(read_city_temps(spark, data_dir), region, Policy.ZERO_FILL).orderBy(F.col("year").desc())


def avg_by_year_keep_sentinel(
    spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION, out_dir: str | None = None
) -> DataFrame:
    """Mean per year within one region with ``-99`` averaged in, written as
    ``year<TAB>mean`` lines in ascending year order; counts unparsable rows."""
    path = out_dir or fresh_dir(spark, "avg_by_year_keep_sentinel")
    obs = Observation("avg_by_year_keep_sentinel")
    rows = year_rows(read_city_temps(spark, data_dir), region).observe(
        obs, F.count_if(_t().isNull()).alias("unparsable_rows")
    )
    means = mean_by(rows, ["year_int"], _t(), Policy.KEEP_SENTINEL).select(F.col("year_int").alias("year"), "avg_temp")
    written = _write_with_diagnostics(spark, means, obs, path, "year int, avg_temp double", [F.col("year")])
    return written.orderBy("year")


# --- per city within one country -------------------------------------------------------


def city_means(city_temps: DataFrame, country: str, policy: Policy) -> DataFrame:
    rows = delivered_rows(city_temps.where(F.col("country") == country))
    return mean_by(rows, ["city"], _t(), policy)


def avg_by_city(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Mean per city within one country, leaving out missing readings; a city whose
    readings are all missing has no row."""
    return city_means(read_city_temps(spark, data_dir), country, Policy.DROP)


def avg_by_city_zero_fill(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Mean per city within one country, unparsable counted as zero; all-missing
    cities are kept with a null mean."""
    return city_means(read_city_temps(spark, data_dir), country, Policy.ZERO_FILL)


def avg_by_city_keep_sentinel(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, out_dir: str | None = None
) -> DataFrame:
    """Mean per city within one country with ``-99`` averaged in, written as
    ``city<TAB>mean`` lines; counts unparsable rows."""
    path = out_dir or fresh_dir(spark, "avg_by_city_keep_sentinel")
    obs = Observation("avg_by_city_keep_sentinel")
    rows = delivered_rows(read_city_temps(spark, data_dir).where(F.col("country") == country)).observe(
        obs, F.count_if(_t().isNull()).alias("unparsable_rows")
    )
    means = mean_by(rows, ["city"], _t(), Policy.KEEP_SENTINEL)
    return _write_with_diagnostics(spark, means, obs, path, "city string, avg_temp double", [F.col("city")])


# --- all three policies side by side ----------------------------------------------------


def missing_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the three policies' means with counts of valid, sentinel and
    unparsable readings, all from one aggregation."""
    rows = delivered_rows(read_city_temps(spark, data_dir))
    t = _t()
    sentinel = t == F.lit(SENTINEL)
    filled = F.coalesce(t, F.lit(0.0))
    return rows.groupBy("region").agg(
        F.avg(F.when(t.isNotNull() & ~sentinel, t)).alias("avg_drop"),
        F.avg(t).alias("avg_keep_sentinel"),
        F.avg(F.when(filled != F.lit(SENTINEL), filled)).alias("avg_zero_fill"),
        F.count_if(t.isNotNull() & ~sentinel).alias("n_valid"),
        F.count_if(t.isNotNull() & sentinel).alias("n_sentinel"),
        F.count_if(t.isNull()).alias("n_unparsable"),
    )


# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------
# ``delivered``: non-header rows with the parsed temperature ``t`` and integer year ``y``.

DELIVERED_ROWS_SQL = r"""
delivered AS (
    SELECT *,
           CASE WHEN regexp_full_match(avg_temperature, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(avg_temperature AS DOUBLE) END AS t,
           CASE WHEN regexp_full_match(year, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(year AS INTEGER) END AS y
    FROM city_temps
    WHERE region IS DISTINCT FROM 'Region'
)"""

_DROP = "t IS NOT NULL AND t <> -99"
_ZERO_FILL_MEAN = "avg(CASE WHEN coalesce(t, 0.0) <> -99 THEN coalesce(t, 0.0) END)"

AVG_BY_REGION_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT region, avg(t) AS avg_temp FROM delivered WHERE {_DROP} GROUP BY region"""

AVG_BY_REGION_KEEP_SENTINEL_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT region, avg(t) AS avg_temp FROM delivered WHERE t IS NOT NULL GROUP BY region"""

AVG_BY_REGION_ZERO_FILL_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT region, {_ZERO_FILL_MEAN} AS avg_temp FROM delivered GROUP BY region"""

AVG_BY_YEAR_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT y AS year, avg(t) AS avg_temp FROM delivered
WHERE region = 'Asia' AND y IS NOT NULL AND {_DROP} GROUP BY y"""

AVG_BY_YEAR_KEEP_SENTINEL_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT y AS year, avg(t) AS avg_temp FROM delivered
WHERE region = 'Asia' AND y IS NOT NULL AND t IS NOT NULL GROUP BY y ORDER BY year"""

AVG_BY_YEAR_ZERO_FILL_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT y AS year, {_ZERO_FILL_MEAN} AS avg_temp FROM delivered
WHERE region = 'Asia' AND y IS NOT NULL GROUP BY y ORDER BY year DESC"""

AVG_BY_CITY_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT city, avg(t) AS avg_temp FROM delivered WHERE country = 'Spain' AND {_DROP} GROUP BY city"""

AVG_BY_CITY_KEEP_SENTINEL_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT city, avg(t) AS avg_temp FROM delivered WHERE country = 'Spain' AND t IS NOT NULL GROUP BY city"""

AVG_BY_CITY_ZERO_FILL_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT city, {_ZERO_FILL_MEAN} AS avg_temp FROM delivered WHERE country = 'Spain' GROUP BY city"""

MISSING_POLICY_COMPARISON_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT region,
       avg(t) FILTER (WHERE {_DROP}) AS avg_drop,
       avg(t) AS avg_keep_sentinel,
       {_ZERO_FILL_MEAN} AS avg_zero_fill,
       count(*) FILTER (WHERE {_DROP}) AS n_valid,
       count(*) FILTER (WHERE t = -99) AS n_sentinel,
       count(*) FILTER (WHERE t IS NULL) AS n_unparsable
FROM delivered GROUP BY region"""
