"""Comparing vocabularies and searching lines, against plain Python and SQL."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck_views, rows_of_duck, rows_of_spark
from tests.tables import corpus_rows, write_tables
from thermolex.plans import saved_counts, vocabulary, words


def saved_files(spark, data_dir: str) -> str:
    """The table of saved counts as tab-separated files, a folder per run."""
    folder = os.path.join(tempfile.mkdtemp(prefix="saved-runs-"), "runs")
    saved = spark.read.parquet(f"{data_dir}/saved_word_counts.parquet")
    lines = saved.select(F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("value"), "run_name")
    lines.write.partitionBy("run_name").text(folder)
    return folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_saved_files_give_the_counts_of_the_table(spark, scale):
    data = f"{data_root()}/{scale}"
    con, folder = duck_views(data), saved_files(spark, data)
    shift = vocabulary.word_share_shift(spark, data, folder)
    assert_same_rows(rows_of_spark(shift, shift.columns), rows_of_duck(con, vocabulary.WORD_SHARE_SHIFT_SQL, shift.columns))
    top = saved_counts.top_words_from_saved_files(spark, folder)
    assert rows_of_spark(top, top.columns) == rows_of_duck(con, saved_counts.TOP_WORDS_FROM_SAVED_COUNTS_SQL, top.columns)


def test_a_copied_file_of_a_run_counts_once(spark, tmp_out):
    for run, name, text in (("a", "part-0", "the\t5\nof 7\n"), ("a", "part-0_copy", "the\t5\nof 7\n"), ("b", "part-0", "the\t5\nsea\t9\n")):
        os.makedirs(f"{tmp_out}/{run}", exist_ok=True)
        with open(f"{tmp_out}/{run}/{name}", "w") as out:
            out.write(text)
    top = saved_counts.top_words_from_saved_files(spark, f"{tmp_out}/*")
    assert [tuple(r) for r in top.collect()] == [("the", 10), ("sea", 9)]


def test_shares_without_saved_counts(spark, tmp_out):
    data = write_tables(spark, corpus_lines=corpus_rows(["sea sea wind"]))
    spark.createDataFrame([], "value string").write.text(f"{tmp_out}/run")
    rows = {r.word: tuple(r)[1:] for r in vocabulary.word_share_shift(spark, data, tmp_out).collect()}
    assert rows == {"sea": (0, 2, None, 2 / 3, None), "wind": (0, 1, None, 1 / 3, None)}


def one_slip(a: str, b: str) -> bool:
    letters = "abcdefghijklmnopqrstuvwxyz"
    parts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    near = {x + y[1:] for x, y in parts if y} | {x + c + y for x, y in parts for c in letters}
    near |= {x + c + y[1:] for x, y in parts if y for c in letters} | {x + y[1] + y[0] + y[2:] for x, y in parts if len(y) > 1}
    return a != b and b in near


def test_misspellings_equal_a_comparison_of_all_words(spark):
    data = f"{data_root()}/sf0.001"
    counts = {r.word: r.cnt for r in words.count_words(words.corpus(spark, data)).collect()}
    counts = {w: n for w, n in counts.items() if len(w) >= 4 and w.isalpha()}
    common = sorted((w for w in counts if counts[w] >= 3), key=lambda w: (-counts[w], w))
    want = {}
    for word, n in counts.items():
        best = next((c for c in common if counts[c] >= 3 * n and abs(len(c) - len(word)) < 2 and one_slip(word, c)), None)
        if best:
            want[word] = (n, best, counts[best])
    got = {r.word: tuple(r)[1:] for r in vocabulary.possible_misspellings(spark, data, factor=3).collect()}
    assert got == want and want


def test_every_kind_of_slip_is_found_and_ties_go_to_the_first_word(spark):
    text = ["harbour " * 30, "harbor arbour harbuor barbour harbours hrabuor", "lake " * 20 + "laker " * 20 + "lakes " * 20 + "lakex"]
    data = write_tables(spark, corpus_lines=corpus_rows(text))
    got = {r.word: r.suggestion for r in vocabulary.possible_misspellings(spark, data).collect()}
    assert got == dict.fromkeys(["harbor", "arbour", "harbuor", "barbour", "harbours"], "harbour") | {"lakex": "lake"}


def test_search_ranks_rare_words_and_short_lines_first(spark):
    lines = ["the Wind, the sea", "wind " * 3 + "a b c d e f", "sea", "nothing here", "", "WIND"]
    data = write_tables(spark, corpus_lines=corpus_rows(lines))
    found = vocabulary.ranked_line_search(spark, data, query="sea? wind sea").collect()
    assert [r["rank"] for r in found] == [1, 2, 3, 4] and {r.line_id for r in found} == {1, 2, 3, 6}
    assert vocabulary.ranked_line_search(spark, data, query="!?").count() == 0
    assert vocabulary.ranked_line_search(spark, write_tables(spark), query="sea").count() == 0


def test_ranked_search_without_words_or_matches_finds_nothing(spark, sf001):
    assert vocabulary.ranked_line_search(spark, sf001, "?!").count() == 0
    assert vocabulary.ranked_line_search(spark, sf001, "qqqzzz").count() == 0


def test_index_shuffles_lines_before_they_become_words(spark, sf001):
    plan = words.word_places(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")
