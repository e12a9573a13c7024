"""Column functions on edge values: what counts as a number, a whole number and a real
date, and the report texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from thermolex.functions.formatting import capital_sentence, key_label, scrub_key, strip_quotes
from thermolex.functions.readings import parse_int, parse_number, reading_date


def test_only_plain_decimal_notation_is_a_number(spark):
    values = ["12.5", " 70.2", "-99", "-99.0", "1e3", "+4.", ".5", "NaN", "Infinity", "12.5d", "0x10", "n/a", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [12.5, 70.2, -99.0, -99.0, 1000.0, 4.0, 0.5, None, None, None, None, None, None, None]


def test_whole_numbers_and_real_dates(spark):
    rows = [("2000", "2", "29"), ("2001", "2", "29"), (" 2000 ", " 3 ", " 1 "), ("201", "3", "1"),
            ("20l1", "1", "1"), ("2000", "13", "1"), ("2000", "1", "0"), ("2000", "1", "1.5"), (None, "1", None)]
    df = spark.createDataFrame(rows, "y string, m string, d string")
    got = [r[0] for r in df.select(reading_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [dt.date(2000, 2, 29), None, dt.date(2000, 3, 1), None, None, None, None, None, None]
    ints = [r[0] for r in df.select(parse_int(F.col("y"))).collect()]
    assert ints == [2000, 2001, 2000, 201, None, 2000, 2000, 2000, None]


def test_report_texts(spark):
    # Made-up lookup values for the test.
    df = spark.createDataFrame([('"Korea, South"', "Seoul (old)", 45.25)], "country string, city string, mean double")
    row = df.select(
        strip_quotes(F.col("country")).alias("q"),
        scrub_key(F.col("city")).alias("s"),
        key_label(F.col("country"), F.col("city")).alias("k"),
        capital_sentence(F.col("city"), F.lit("Korea"), F.col("mean")).alias("o"),
    ).first()
    assert row["q"] == "Korea, South"
    assert row["s"] == "Seoulold"
    assert row["k"] == '"Korea, South", Seoul (old)'
    assert row["o"] == "Seoul (old) is the capital of Korea and its average temperature is 45.25"
