"""Streaming jobs on landing files written by the test: results equal the batch jobs,
and a stop and restart from the checkpoint neither loses nor repeats a file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tests.tables import HEADER, reading
from thermolex.plans import  words
from thermolex.sources.tables import CORPUS_LINES_SCHEMA
from thermolex.streaming import words as stream_words

R = reading
# Made-up text and readings for the test.
LINE_BATCHES = [["the cat sat", "The dog"], ["a cat, a dog", ""], ["THE end the"]]
READING_BATCHES = [
    [HEADER, R("Asia", "Japan", "Tokyo", "2000", "1", "1", "40.0", loaded_at=dt.datetime(2000, 2, 1)),
     R("Europe", "Spain", "Madrid", "2000", "1", "1", "-99", loaded_at=dt.datetime(2000, 2, 1))],
    [R("Asia", "Japan", "Tokyo", "2000", "1", "1", "42.0", file_name="incoming/b.csv", loaded_at=dt.datetime(2000, 3, 1)),
     R("Europe", "Spain", "Madrid", "2000", "1", "2", "n/a", loaded_at=dt.datetime(2000, 3, 1))],
    [R("Europe", "Spain", "Madrid", "2000", "1", "3", "30.0", loaded_at=dt.datetime(2000, 4, 1)),
     R("Asia", "Japan", "Tokyo", "2000", "1", "1", "39.0", file_name="incoming/a.csv", loaded_at=dt.datetime(1999, 1, 1))],
]


def land(spark, folder, index, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/piece-{index:04d}")


def line_rows(batch, offset):
    return [(offset + i, f"f{offset}", i + 1, line, dt.datetime(2022, 1, 1 + offset)) for i, line in enumerate(batch)]


def sorted_rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_word_count_stream_resumes_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-words-")
    landing, glob = f"{base}/landing", f"{base}/landing/*/*.parquet"
    land(spark, landing, 0, line_rows(LINE_BATCHES[0], 0), CORPUS_LINES_SCHEMA)
    stream_words.start_word_count_stream(spark, glob, f"{base}/table", f"{base}/ckpt").awaitTermination()
    for i in (1, 2):
        land(spark, landing, i, line_rows(LINE_BATCHES[i], i), CORPUS_LINES_SCHEMA)
    # A second run of the job resumes from the checkpoint and reads only the new files.
    stream_words.start_word_count_stream(spark, glob, f"{base}/table", f"{base}/ckpt").awaitTermination()
    stream_words.start_word_count_stream(spark, glob, f"{base}/table", f"{base}/ckpt").awaitTermination()
    everything = spark.read.parquet(glob)
    expected = words.count_words(everything)
    assert sorted_rows(stream_words.read_word_counts(spark, f"{base}/table"), ["word", "cnt"]) == sorted_rows(
        expected, ["word", "cnt"]
    )
    stream_words.start_top_words_stream(spark, glob, f"{base}/top", f"{base}/ckpt-top", n=3).awaitTermination()
    top = [tuple(r) for r in stream_words.read_top_words(spark, f"{base}/top").collect()]
    assert top == [tuple(r) for r in words.most_frequent(expected, 3).collect()]
