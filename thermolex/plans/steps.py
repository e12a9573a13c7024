"""Each building block of the jobs, run on its own over the whole tables.

These jobs expose the intermediate results of the word and temperature reports
(scans, filters, the four joins, aggregates, orderings, tokens and text forms) so
that each step can be inspected, tested and reused. None of them samples or caps its
input; ``preview`` and ``top_k`` keep a limit because the limit is the point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from thermolex.functions.formatting import capital_sentence, decimal_text, key_label, scrub_key, strip_quotes
from thermolex.functions.readings import SENTINEL, is_header, parse_int, parse_number
from thermolex.functions.words import normalize_piece, split_pieces
from thermolex.operators.aggregate import Policy, count_by, mean_by
from thermolex.plans.capitals import capital_names, lookup_rows
from thermolex.plans.temperature import DEFAULT_REGION, DELIVERED_ROWS_SQL, delivered_rows, observed_metrics
from thermolex.plans.words import DEFAULT_TERMS, WORDS_SQL, corpus, count_words, most_frequent
from thermolex.session import fresh_dir
from thermolex.sources.delimited import read_counts_tsv, write_table, write_tsv
from thermolex.sources.tables import read_capital_list, read_city_temps, read_saved_word_counts

# The eight positional fields of a delivered readings line.
READING_FIELDS = ["region", "country", "state", "city", "month", "day", "year", "avg_temperature"]


# --- scans and sinks ----------------------------------------------------------------------


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered text as lines: ``file_name, line``."""
    return corpus(spark, data_dir).select("file_name", "line")


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered readings by position, every field as text, headers included."""
    return read_city_temps(spark, data_dir).select(*READING_FIELDS)


def scan_capitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capitals lookup as delivered: ``country, capital``."""
    return read_capital_list(spark, data_dir).select("country", "capital")


def write_tsv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the saved counts as ``word<TAB>count`` lines and reads them back with the
    two-column schema; malformed rows (no count) come back with a null count."""
    path = out_dir or fresh_dir(spark, "counts_tsv")
    write_tsv(read_saved_word_counts(spark, data_dir).select("word", "cnt"), path)
    return read_counts_tsv(spark, path)


def scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved word counts as ``word, cnt``, malformed rows included."""
    return read_saved_word_counts(spark, data_dir).select("word", "cnt")


# --- projections, filters and predicates ---------------------------------------------------


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields the reports use, named: ``region, country, city, year, temp_raw``."""
    return read_city_temps(spark, data_dir).select(
        "region", "country", "city", "year", F.col("avg_temperature").alias("temp_raw")
    )


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without header lines, wherever they occur."""
    return scan_readings(spark, data_dir).where(~is_header(F.col("region")))


def filter_equals(spark: SparkSession, data_dir: str, column: str = "region", value: str = DEFAULT_REGION) -> DataFrame:
    """Readings whose ``column`` equals ``value`` exactly (case-sensitive, no trimming)."""
    return scan_readings(spark, data_dir).where(F.col(column) == value)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_rows(read_city_temps(spark, data_dir)).select(*READING_FIELDS, "t")


def drop_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header readings with a number other than the ``-99`` sentinel."""
    return _parsed(spark, data_dir).where(F.col("t").isNotNull() & (F.col("t") != F.lit(SENTINEL)))


def drop_unparsable(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Non-header readings whose temperature is a number, written as a table (``rows`` in
    the output folder). How many rows were skipped is stored beside it (``skipped``),
    counted in the same pass."""
    base = out_dir or fresh_dir(spark, "drop_unparsable")
    obs = Observation("drop_unparsable")
    rows = _parsed(spark, data_dir).observe(obs, F.count_if(F.col("t").isNull()).alias("skipped"))
    write_table(rows.where(F.col("t").isNotNull()), f"{base}/rows")
    skipped = int(observed_metrics(obs).get("skipped", 0))
    write_table(spark.createDataFrame([(skipped,)], "skipped bigint").coalesce(1), f"{base}/skipped")
    return spark.read.parquet(f"{base}/rows")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every space-separated piece of every line: ``file_name, piece`` (empty pieces
    included)."""
    return corpus(spark, data_dir).select("file_name", F.explode(split_pieces(F.col("line"))).alias("piece"))


def drop_empty_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every line, ``file_name, word``: pieces that normalise to nothing
    are gone."""
    pieces = tokenize(spark, data_dir)
    words = pieces.select("file_name", normalize_piece(F.col("piece")).alias("word"))
    return words.where(F.col("word") != "")


def filter_terms(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """The words that equal one of the terms: ``file_name, word``."""
    return drop_empty_words(spark, data_dir).where(F.col("word").isin(sorted(set(terms))))


# --- joins ---------------------------------------------------------------------------------


def semi_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of each country's own capital: matched on country and city together;
    repeated lookup rows never repeat a reading."""
    pairs = lookup_rows(read_capital_list(spark, data_dir)).select(
        F.col("country").alias("c_country"), F.col("capital").alias("c_city")
    ).distinct()
    readings = _parsed(spark, data_dir)
    return readings.join(
        pairs,
        (readings["country"] == F.col("c_country")) & (readings["city"] == F.col("c_city")),
        "left_semi",
    )


def inner_join_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings joined to every lookup row naming their city as a capital, whatever
    the country: a reading appears once per matching lookup row, with ``capital_of``."""
    lookup = lookup_rows(read_capital_list(spark, data_dir)).select(
        F.col("country").alias("capital_of"), F.col("capital").alias("city")
    )
    return _parsed(spark, data_dir).join(lookup, "city", "inner")


def broadcast_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose city is in the broadcast set of capital names."""
    names = capital_names(read_capital_list(spark, data_dir))
    return _parsed(spark, data_dir).join(names, "city", "left_semi")


# --- aggregations --------------------------------------------------------------------------


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word: ``word, cnt``."""
    return count_words(corpus(spark, data_dir))


def conditional_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per region that skips the sentinel inside the aggregate but keeps every
    region, with a null mean where nothing is left."""
    rows = _parsed(spark, data_dir)
    t = F.col("t")
    return rows.groupBy("region").agg(F.avg(F.when(t != F.lit(SENTINEL), t)).alias("avg_temp"))


def mean_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per city and country, leaving out missing readings."""
    return mean_by(_parsed(spark, data_dir), ["city", "country"], F.col("t"), Policy.DROP).select(
        "city", "country", "avg_temp"
    )


def having_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per country and city with the sentinel averaged in, only for groups that
    have at least one numeric reading: ``country, city, n, avg_temp``."""
    rows = _parsed(spark, data_dir)
    grouped = rows.groupBy("country", "city").agg(F.count("t").alias("n"), F.avg("t").alias("avg_temp"))
    return grouped.where(F.col("n") >= 1)


# --- orderings -----------------------------------------------------------------------------


def top_k(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """At most ``n`` words by count descending, ties by word."""
    return most_frequent(count_by_key(spark, data_dir), n)


def sort_key_desc(spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Yearly means of one region, latest year first (a total sort on the key)."""
    rows = _parsed(spark, data_dir).where(F.col("region") == region).withColumn("year_int", parse_int(F.col("year")))
    means = mean_by(rows.where(F.col("year_int").isNotNull()), ["year_int"], F.col("t"), Policy.DROP)
    return means.select(F.col("year_int").alias("year"), "avg_temp").orderBy(F.col("year").desc())


def sort_key_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in byte order of word (a range-partitioned total sort)."""
    return count_by_key(spark, data_dir).orderBy("word")


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` per-city means in key order, as a report preview."""
    means = mean_by_keys(spark, data_dir)
    return means.orderBy("city", "country").limit(n)


# --- scalar functions ----------------------------------------------------------------------


def normalize_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct written piece with the word it gives, stripping first and
    lower-casing first: ``piece, word, word_lower_first``."""
    pieces = tokenize(spark, data_dir).select("piece").distinct()
    return pieces.select(
        "piece",
        normalize_piece(F.col("piece")).alias("word"),
        normalize_piece(F.col("piece"), lower_first=True).alias("word_lower_first"),
    )


def strip_quotes_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup with every double quote deleted from both fields."""
    lookup = read_capital_list(spark, data_dir)
    return lookup.select(
        strip_quotes(F.col("country")).alias("country"), strip_quotes(F.col("capital")).alias("capital")
    )


def scrub_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup with both fields reduced to ASCII letters, digits and commas."""
    lookup = read_capital_list(spark, data_dir)
    return lookup.select(scrub_key(F.col("country")).alias("country"), scrub_key(F.col("capital")).alias("capital"))


def parse_number_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct temperature text with the number it gives (null if none) and the
    zero-filled number: ``avg_temperature, t, t_or_zero``."""
    values = read_city_temps(spark, data_dir).select("avg_temperature").distinct()
    t = parse_number(F.col("avg_temperature"))
    return values.select("avg_temperature", t.alias("t"), F.coalesce(t, F.lit(0.0)).alias("t_or_zero"))


def format_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city means of each country's own capital as text: ``label`` (``country,
    city``) and ``value`` (the mean)."""
    rows = semi_join_composite(spark, data_dir).where(F.col("t").isNotNull())
    means = rows.groupBy("country", "city").agg(F.avg("t").alias("avg_temp"))
    return means.select(
        key_label(F.col("country"), F.col("city")).alias("label"), decimal_text(F.col("avg_temp")).alias("value")
    )


def filter_min_year(spark: SparkSession, data_dir: str, min_year: int = 2000) -> DataFrame:
    """Non-header readings from ``min_year`` on; years that are not whole numbers are
    left out."""
    return _parsed(spark, data_dir).where(parse_int(F.col("year")) >= F.lit(min_year))


def format_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence per capital-named city with its mean: ``city, country, output``."""
    means = mean_by_keys(spark, data_dir).join(
        capital_names(read_capital_list(spark, data_dir)), "city", "left_semi"
    )
    sentence = capital_sentence(F.col("city"), F.col("country"), F.col("avg_temp"))
    return means.select("city", "country", sentence.alias("output"))


# --- Result statements in SQL (DuckDB, over the raw tables as views) ------------------------

_FIELDS = "region, country, state, city, month, day, year, avg_temperature"
_LOOKUP = "lookup AS (SELECT country, capital FROM capital_list WHERE capital IS NOT NULL)"
_KEPT = "t IS NOT NULL AND t <> -99"

SCAN_TEXT_SQL = "SELECT file_name, line FROM corpus_lines"
SCAN_READINGS_SQL = f"SELECT {_FIELDS} FROM city_temps"
SCAN_CAPITALS_SQL = "SELECT country, capital FROM capital_list"
WRITE_TSV_ROUND_TRIP_SQL = "SELECT word, cnt FROM saved_word_counts"
SCAN_COUNTS_SQL = "SELECT word, cnt FROM saved_word_counts"
PROJECT_FIELDS_SQL = "SELECT region, country, city, year, avg_temperature AS temp_raw FROM city_temps"
DROP_HEADER_SQL = f"SELECT {_FIELDS} FROM city_temps WHERE region IS DISTINCT FROM 'Region'"
FILTER_EQUALS_SQL = f"SELECT {_FIELDS} FROM city_temps WHERE region = 'Asia'"
DROP_SENTINEL_SQL = f"WITH {DELIVERED_ROWS_SQL} SELECT {_FIELDS}, t FROM delivered WHERE {_KEPT}"
DROP_UNPARSABLE_SQL = f"WITH {DELIVERED_ROWS_SQL} SELECT {_FIELDS}, t FROM delivered WHERE t IS NOT NULL"
TOKENIZE_SQL = "SELECT file_name, unnest(string_split(line, ' ')) AS piece FROM corpus_lines"
DROP_EMPTY_WORDS_SQL = f"WITH {WORDS_SQL} SELECT file_name, word FROM words WHERE word <> ''"
FILTER_TERMS_SQL = (
    f"WITH {WORDS_SQL} SELECT file_name, word FROM words WHERE word IN ('america', 'president', 'washington')"
)
SEMI_JOIN_COMPOSITE_SQL = f"""WITH {DELIVERED_ROWS_SQL}, {_LOOKUP}
SELECT {_FIELDS}, t FROM delivered d
WHERE EXISTS (SELECT 1 FROM lookup l WHERE l.country = d.country AND l.capital = d.city)"""
INNER_JOIN_CITY_SQL = f"""WITH {DELIVERED_ROWS_SQL}, {_LOOKUP}
SELECT d.region, d.country, d.state, d.city, d.month, d.day, d.year, d.avg_temperature, d.t, l.country AS capital_of
FROM delivered d JOIN lookup l ON d.city = l.capital"""
BROADCAST_SEMI_JOIN_SQL = f"""WITH {DELIVERED_ROWS_SQL}, {_LOOKUP}
SELECT {_FIELDS}, t FROM delivered WHERE city IN (SELECT capital FROM lookup)"""
CONDITIONAL_MEAN_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT region, avg(CASE WHEN t <> -99 THEN t END) AS avg_temp FROM delivered GROUP BY region"""
MEAN_BY_KEYS_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT city, country, avg(t) AS avg_temp FROM delivered WHERE {_KEPT} GROUP BY city, country"""
HAVING_VALID_READINGS_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT country, city, count(t) AS n, avg(t) AS avg_temp FROM delivered GROUP BY country, city HAVING count(t) >= 1"""
SORT_KEY_DESC_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT y AS year, avg(t) AS avg_temp FROM delivered
WHERE region = 'Asia' AND y IS NOT NULL AND {_KEPT} GROUP BY y ORDER BY year DESC"""
PREVIEW_SQL = f"""WITH {DELIVERED_ROWS_SQL}
SELECT city, country, avg(t) AS avg_temp FROM delivered WHERE {_KEPT}
GROUP BY city, country ORDER BY city, country LIMIT 20"""
NORMALIZE_WORD_SQL = """WITH pieces AS (SELECT DISTINCT unnest(string_split(line, ' ')) AS piece FROM corpus_lines)
SELECT piece, lower(regexp_replace(piece, '[^a-zA-Z0-9]', '', 'g')) AS word,
       regexp_replace(lower(piece), '[^a-z0-9]', '', 'g') AS word_lower_first
FROM pieces"""
STRIP_QUOTES_LOOKUP_SQL = """SELECT replace(country, '"', '') AS country, replace(capital, '"', '') AS capital
FROM capital_list"""
SCRUB_KEY_LOOKUP_SQL = """SELECT regexp_replace(country, '[^a-zA-Z0-9,]', '', 'g') AS country,
       regexp_replace(capital, '[^a-zA-Z0-9,]', '', 'g') AS capital
FROM capital_list"""
PARSE_NUMBER_VALUES_SQL = r"""WITH parsed AS (
    SELECT DISTINCT avg_temperature,
           CASE WHEN regexp_full_match(avg_temperature, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(avg_temperature AS DOUBLE) END AS t
    FROM city_temps
)
SELECT avg_temperature, t, coalesce(t, 0.0) AS t_or_zero FROM parsed"""
FORMAT_KEY_VALUE_SQL = f"""WITH {DELIVERED_ROWS_SQL}, {_LOOKUP},
means AS (
    SELECT country, city, avg(t) AS avg_temp FROM delivered d
    WHERE t IS NOT NULL AND EXISTS (SELECT 1 FROM lookup l WHERE l.country = d.country AND l.capital = d.city)
    GROUP BY country, city
)
SELECT country || ', ' || city AS label, CAST(avg_temp AS VARCHAR) AS value FROM means"""
FILTER_MIN_YEAR_SQL = f"WITH {DELIVERED_ROWS_SQL} SELECT {_FIELDS}, t FROM delivered WHERE y >= 2000"
FORMAT_SENTENCE_SQL = f"""WITH {DELIVERED_ROWS_SQL}, {_LOOKUP},
means AS (
    SELECT city, country, avg(t) AS avg_temp FROM delivered
    WHERE {_KEPT} AND city IN (SELECT capital FROM lookup) GROUP BY city, country
)
SELECT city, country,
       city || ' is the capital of ' || country || ' and its average temperature is ' || CAST(avg_temp AS VARCHAR)
           AS output
FROM means"""
