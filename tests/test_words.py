"""Word jobs on hand-made lines: what a word is, counting, searching and ranking."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.tables import corpus_rows, write_tables
from thermolex.plans import batch, words
from thermolex.sources.delimited import read_counts_tsv

# The tab and the double space are deliberate: only the space character separates words.
LINES = ["The President, the PRESIDENT;  the president's", "America -- well-known Café 05", "", "a\tb america"]
EXPECTED = {"05": 1, "ab": 1, "america": 2, "caf": 1, "president": 2, "presidents": 1, "the": 3, "wellknown": 1}


def as_dict(df):
    return {r["word"]: r["cnt"] for r in df.collect()}


def test_word_count_normalises_pieces(spark, tmp_out):
    data = write_tables(spark, corpus_lines=corpus_rows(LINES))
    assert as_dict(words.word_count(spark, data, out_dir=tmp_out)) == EXPECTED


def test_word_count_writes_sorted_tsv_and_refuses_to_overwrite(spark, tmp_out):
    data = write_tables(spark, corpus_lines=corpus_rows(LINES))
    words.word_count(spark, data, out_dir=tmp_out)
    text = "".join(
        open(os.path.join(tmp_out, f)).read() for f in sorted(os.listdir(tmp_out)) if f.startswith("part-")
    )
    lines = text.splitlines()
    assert lines == [f"{w}\t{c}" for w, c in sorted(EXPECTED.items(), key=lambda kv: kv[0].encode())]
    try:
        words.word_count(spark, data, out_dir=tmp_out)
    except Exception as err:
        assert "already exists" in str(err).lower()
    else:
        raise AssertionError("an existing output folder was overwritten")


def test_word_search_and_top_words(spark, tmp_out):
    data = write_tables(spark, corpus_lines=corpus_rows(LINES))
    hits = words.word_search(spark, data, terms=["america", "president", "washington", "president"], out_dir=tmp_out)
    assert as_dict(hits) == {"america": 2, "president": 2}
    top = words.top_words(spark, data, n=2, out_dir=tmp_out + "-top")
    assert [tuple(r) for r in top.collect()] == [("the", 3), ("america", 2)]
    saved = read_counts_tsv(spark, tmp_out + "-top/counts")
    assert as_dict(saved) == EXPECTED


def test_lower_first_differs_only_on_special_letters(spark):
    # The dotted capital I and the Kelvin sign lower-case to ASCII letters.
    data = write_tables(spark, corpus_lines=corpus_rows(["\u0130stanbul \u212aelvin plain"]))
    assert as_dict(words.word_count_lower_first(spark, data)) == {"istanbul": 1, "kelvin": 1, "plain": 1}
    assert as_dict(words.count_words(words.corpus(spark, data))) == {"stanbul": 1, "elvin": 1, "plain": 1}


def test_per_file_reports(spark):
    rows = corpus_rows(["b a a", "c"], file_name="f1") + corpus_rows(["a b b", ""], file_name="f2")
    data = write_tables(spark, corpus_lines=[(i, *r[1:]) for i, r in enumerate(rows)])
    by_file = {(r["file_name"], r["word"]): r["cnt"] for r in words.word_count_by_file(spark, data).collect()}
    assert by_file == {("f1", "a"): 2, ("f1", "b"): 1, ("f1", "c"): 1, ("f2", "a"): 1, ("f2", "b"): 2}
    freq = {r["word"]: (r["files"], r["cnt"]) for r in words.word_document_frequency(spark, data).collect()}
    assert freq == {"a": (2, 3), "b": (2, 3), "c": (1, 1)}
    top = [tuple(r) for r in words.top_words_per_file(spark, data, n=2).orderBy("file_name", "rank").collect()]
    assert top == [("f1", 1, "a", 2), ("f1", 2, "b", 1), ("f2", 1, "b", 2), ("f2", 2, "a", 1)]


def test_variant_counts_and_token_stats(spark):
    data = write_tables(spark, corpus_lines=corpus_rows(["The the THE, -- x", "", "   "]))
    variants = {r["word"]: (r["forms"], r["cnt"]) for r in words.word_variant_counts(spark, data).collect()}
    assert variants == {"the": (3, 3), "x": (1, 1)}
    stats = words.corpus_token_stats(spark, data).first().asDict()
    assert stats == {"lines": 3, "empty_lines": 2, "pieces": 10, "words": 4, "dropped": 6, "distinct_words": 2}


def test_token_stats_of_empty_corpus(spark):
    data = write_tables(spark, corpus_lines=[])
    stats = words.corpus_token_stats(spark, data).first().asDict()
    assert stats == {"lines": 0, "empty_lines": 0, "pieces": 0, "words": 0, "dropped": 0, "distinct_words": 0}


def test_approximate_reports_are_within_bounds(spark, sf001):
    exact = words.count_words(words.corpus(spark, sf001))
    n_distinct = exact.count()
    estimate = words.approx_distinct_words(spark, sf001).first()["distinct_words"]
    assert abs(estimate - n_distinct) <= 0.05 * n_distinct
    total = exact.agg(F.sum("cnt")).first()[0]
    share = 0.005
    reported = as_dict(words.approx_top_words(spark, sf001, share=share))
    truth = as_dict(exact)
    assert all(truth[w] >= 0.8 * share * total and abs(c - truth[w]) <= 0.001 * total for w, c in reported.items())
    assert {w for w, c in truth.items() if c >= share * total} <= set(reported)


def test_word_reports_batch_rerun_keeps_finished_reports(spark, tmp_out):
    data = write_tables(spark, corpus_lines=corpus_rows(LINES))
    first = sorted(tuple(r) for r in batch.word_reports_batch(spark, data, n=2, out_dir=tmp_out).collect())
    count_files = sorted(os.listdir(os.path.join(tmp_out, "count")))
    stamp = os.path.getmtime(os.path.join(tmp_out, "count", count_files[-1]))
    again = sorted(tuple(r) for r in batch.word_reports_batch(spark, data, n=2, out_dir=tmp_out).collect())
    assert first == again
    assert os.path.getmtime(os.path.join(tmp_out, "count", count_files[-1])) == stamp
    assert ("top", "the", 3) in first and ("search", "america", 2) in first and ("count", "05", 1) in first
