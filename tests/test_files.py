"""Reading delivered files directly: text files as lines, readings and capitals as
positional CSV, and saved counts as tab-separated text."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.test_temperature import CAPITALS, READINGS
from thermolex.functions.fields import positional_fields
from thermolex.plans import temperature, words
from thermolex.sources.delimited import read_capitals_csv, read_readings_csv


def test_text_files_are_counted_line_by_line(spark, tmp_out):
    os.makedirs(tmp_out)
    with open(os.path.join(tmp_out, "a.txt"), "w", encoding="utf-8") as f:
        f.write("The cat\r\nsat on\nthe mat\n")
    counts = {r["word"]: r["cnt"] for r in words.word_count_files(spark, tmp_out, tmp_out + "-counts").collect()}
    assert counts == {"the": 2, "cat": 1, "sat": 1, "on": 1, "mat": 1}


def test_readings_and_capitals_csv_round_trip(spark, tmp_out):
    os.makedirs(tmp_out)
    with open(os.path.join(tmp_out, "readings.csv"), "w") as f:
        for row in READINGS:
            f.write(",".join(v if v is not None else "" for v in row[:8]) + "\n")
    with open(os.path.join(tmp_out, "capitals.csv"), "w") as f:
        for country, capital in CAPITALS + [("Korea, South", "Seoul")]:
            f.write(f'"{country}","{capital}"\n')
    rows = read_readings_csv(spark, os.path.join(tmp_out, "readings.csv"))
    means = {r["region"]: r["avg_temp"] for r in temperature.region_means(rows).collect()}
    assert means == {"Asia": 44.0, "Europe": 48.75, "North America": 50.25}
    caps = read_capitals_csv(spark, os.path.join(tmp_out, "capitals.csv"), header=True)
    assert ("Korea, South", "Seoul") in {tuple(r) for r in caps.collect()}
    assert caps.where(F.col("country") == "country").count() == 0


def test_positional_fields_tolerate_short_lines(spark):
    df = spark.createDataFrame([("Asia,Japan,,Tokyo,1,2,2000,41.5",), ("Asia,Japan",)], "line string")
    picked = df.select(*positional_fields(F.col("line"), {0: "region", 3: "city", 7: "temp_raw"}))
    assert [tuple(r) for r in picked.collect()] == [("Asia", "Tokyo", "41.5"), ("Asia", None, None)]
