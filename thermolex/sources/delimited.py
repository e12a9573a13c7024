"""Delimited text sinks and sources: tab-separated results, comma-separated inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Positional layout of a delivered readings CSV line; every field is text.
READINGS_CSV_SCHEMA = (
    "region string, country string, state string, city string, month string, day string, "
    "year string, avg_temperature string"
)
# Positional layout of the capitals CSV: later fields, if any, are ignored.
CAPITALS_CSV_SCHEMA = "country string, capital string"
# Layout of a saved word-count file: word TAB count.
COUNTS_TSV_SCHEMA = "word string, cnt bigint"


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes ``key<TAB>value`` lines without a header.

    The default mode refuses to overwrite an existing folder, so a finished result is
    never clobbered by accident. Row order within the output follows the DataFrame's
    partitions: sort with ``orderBy`` (a range-partitioned sort) first for files in
    key order; part files then follow each other in order.
    """
    (
        df.write.mode(mode)
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", "\u0000")
        .option("escapeQuotes", "false")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_counts_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Reads word-count files (``word<TAB>count``) with their two-column schema."""
    return spark.read.schema(COUNTS_TSV_SCHEMA).option("sep", "\t").option("quote", "\u0000").csv(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads tab-separated result files with the given schema."""
    return spark.read.schema(schema).option("sep", "\t").option("quote", "\u0000").csv(path)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads delivered readings files with an explicit all-text schema.

    Header lines are kept as rows (their first field is ``Region``) because files are
    concatenated and headers occur anywhere; cleaning removes them.
    """
    return (
        spark.read.schema(READINGS_CSV_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_capitals_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Reads the quoted capitals lookup; commas inside quotes stay in the field."""
    return spark.read.schema(CAPITALS_CSV_SCHEMA).option("header", str(header).lower()).option("quote", '"').option("escape", '"').csv(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Writes a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
