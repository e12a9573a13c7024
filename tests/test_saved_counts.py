"""Saved word counts: merging runs, ranking totals, reading saved files, and adding new
text to running totals exactly once."""

from __future__ import annotations

import datetime as dt

from tests.tables import corpus_rows, write_tables
from thermolex.plans import saved_counts
from thermolex.sources.delimited import write_tsv

SAVED = [
    ("the", 5, "run1"), ("of", 2, "run1"), ("the", 3, "run2"), ("zz", 3, "run2"),
    ("the", 3, "run2"),  # a copied run repeats its rows exactly
    ("bad 7", None, "run2"),  # a malformed line whose tab was lost
]


def test_merge_and_top(spark, tmp_out):
    data = write_tables(spark, saved_word_counts=SAVED)
    merged = {r["word"]: (r["cnt"], r["runs"]) for r in saved_counts.merge_saved_word_counts(spark, data, out_dir=tmp_out).collect()}
    assert merged == {"the": (8, 2), "of": (2, 1), "zz": (3, 1)}
    top = [tuple(r) for r in saved_counts.top_words_from_saved_counts(spark, data, n=2).collect()]
    assert top == [("the", 8), ("zz", 3)]


def test_top_from_saved_tsv_files(spark, tmp_out):
    write_tsv(spark.createDataFrame([("the", 5), ("of", 2)], "word string, cnt bigint").coalesce(1), f"{tmp_out}/run1")
    write_tsv(spark.createDataFrame([("of", 9)], "word string, cnt bigint").coalesce(1), f"{tmp_out}/run2")
    top = [tuple(r) for r in saved_counts.top_words_from_saved_files(spark, f"{tmp_out}/*", n=2).collect()]
    assert top == [("of", 11), ("the", 5)]


def test_incremental_totals_count_each_piece_once(spark, tmp_out):
    first_piece = corpus_rows(["the cat"], file_name="f1", arrived_at=dt.datetime(2022, 1, 1))
    data = write_tables(spark, saved_word_counts=SAVED, corpus_lines=first_piece)
    once = {r["word"]: r["cnt"] for r in saved_counts.word_count_incremental(spark, data, state_dir=tmp_out).collect()}
    assert once == {"the": 9, "of": 2, "zz": 3, "cat": 1}
    twice = {r["word"]: r["cnt"] for r in saved_counts.word_count_incremental(spark, data, state_dir=tmp_out).collect()}
    assert twice == once
    second_piece = corpus_rows(["cat dog"], file_name="f1", arrived_at=dt.datetime(2022, 5, 1))
    more = write_tables(spark, saved_word_counts=SAVED, corpus_lines=first_piece + [(9, *second_piece[0][1:])])
    after = {r["word"]: r["cnt"] for r in saved_counts.word_count_incremental(spark, more, state_dir=tmp_out).collect()}
    assert after == {"the": 9, "of": 2, "zz": 3, "cat": 2, "dog": 1}


def test_incremental_run_after_a_crash_ignores_the_unfinished_version(spark, tmp_out):
    first_piece = corpus_rows(["the cat"], file_name="f1", arrived_at=dt.datetime(2022, 1, 1))
    data = write_tables(spark, saved_word_counts=SAVED, corpus_lines=first_piece)
    saved_counts.word_count_incremental(spark, data, state_dir=tmp_out)
    # A run that stopped while writing leaves a version without completion markers.
    spark.createDataFrame([("cat", 1000)], "word string, cnt bigint").write.parquet(f"{tmp_out}/v2/totals/part")
    second_piece = corpus_rows(["cat dog"], file_name="f1", arrived_at=dt.datetime(2022, 5, 1))
    more = write_tables(spark, saved_word_counts=SAVED, corpus_lines=first_piece + [(9, *second_piece[0][1:])])
    after = {r["word"]: r["cnt"] for r in saved_counts.word_count_incremental(spark, more, state_dir=tmp_out).collect()}
    assert after == {"the": 9, "of": 2, "zz": 3, "cat": 2, "dog": 1}
