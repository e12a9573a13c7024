"""The four raw tables, read from Parquet with explicit schemas.

Every field of a delivered readings line is kept as text, exactly as the files carry
it; parsing happens later so that rows that fail to parse can be counted and set
aside instead of failing the job. Passing the schema keeps the scan from inferring
anything and lets Catalyst prune unused columns at the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One line of a delivered readings file, every field as text, plus where it came from.
CITY_TEMPS_SCHEMA = (
    "region string, country string, state string, city string, month string, day string, "
    "year string, avg_temperature string, file_name string, line_no bigint, loaded_at timestamp_ntz"
)
# The country/capital lookup as a CSV reader without header handling returns it.
CAPITAL_LIST_SCHEMA = "country string, capital string"
# One line of a delivered text file.
CORPUS_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, arrived_at timestamp_ntz"
# Word counts saved by earlier word-count runs.
SAVED_WORD_COUNTS_SCHEMA = "word string, cnt bigint, run_name string"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_city_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CITY_TEMPS_SCHEMA).parquet(table_path(data_dir, "city_temps"))


def read_capital_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CAPITAL_LIST_SCHEMA).parquet(table_path(data_dir, "capital_list"))


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CORPUS_LINES_SCHEMA).parquet(table_path(data_dir, "corpus_lines"))


def read_saved_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SAVED_WORD_COUNTS_SCHEMA).parquet(table_path(data_dir, "saved_word_counts"))
