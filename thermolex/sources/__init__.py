"""Readers and writers: the raw tables, delivered text and delimited files."""

from thermolex.sources.delimited import (
    read_capitals_csv,
    read_counts_tsv,
    read_readings_csv,
    write_table,
    write_tsv,
)
from thermolex.sources.tables import (
    CAPITAL_LIST_SCHEMA,
    CITY_TEMPS_SCHEMA,
    CORPUS_LINES_SCHEMA,
    SAVED_WORD_COUNTS_SCHEMA,
    read_capital_list,
    read_city_temps,
    read_corpus_lines,
    read_saved_word_counts,
)
from thermolex.sources.text import read_text_lines

__all__ = [
    "CAPITAL_LIST_SCHEMA",
    "CITY_TEMPS_SCHEMA",
    "CORPUS_LINES_SCHEMA",
    "SAVED_WORD_COUNTS_SCHEMA",
    "read_capital_list",
    "read_capitals_csv",
    "read_city_temps",
    "read_corpus_lines",
    "read_counts_tsv",
    "read_readings_csv",
    "read_saved_word_counts",
    "read_text_lines",
    "write_table",
    "write_tsv",
]
