"""Builds small raw tables in a temporary folder, laid out like the real ones, so that
whole jobs can run on hand-made rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from thermolex.sources.tables import (
    CAPITAL_LIST_SCHEMA,
    CITY_TEMPS_SCHEMA,
    CORPUS_LINES_SCHEMA,
    SAVED_WORD_COUNTS_SCHEMA,
)

LOADED = dt.datetime(2001, 2, 1, 8, 0, 0)
EMPTY_CORPUS = []


def write_tables(spark, city_temps=None, capital_list=None, corpus_lines=None, saved_word_counts=None) -> str:
    """Writes the given rows as Parquet tables and returns the folder."""
    folder = tempfile.mkdtemp(prefix="thermolex-tables-")
    for name, rows, schema in (
        ("city_temps", city_temps, CITY_TEMPS_SCHEMA),
        ("capital_list", capital_list, CAPITAL_LIST_SCHEMA),
        ("corpus_lines", corpus_lines, CORPUS_LINES_SCHEMA),
        ("saved_word_counts", saved_word_counts, SAVED_WORD_COUNTS_SCHEMA),
    ):
        spark.createDataFrame(rows or [], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def corpus_rows(lines, file_name="texts/a.txt", arrived_at=dt.datetime(2022, 1, 1)):
    return [(i + 1, file_name, i + 1, line, arrived_at) for i, line in enumerate(lines)]


def reading(region, country, city, year, month, day, temp, state=None, file_name="incoming/a.csv", line_no=2,
            loaded_at=LOADED):
    return (region, country, state, city, month, day, year, temp, file_name, line_no, loaded_at)


HEADER = ("Region", "Country", "State", "City", "Month", "Day", "Year", "AvgTemperature", "incoming/a.csv", 1, LOADED)
