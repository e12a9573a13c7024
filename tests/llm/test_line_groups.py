"""Removed lines and counted links against comparisons of all pairs."""

from __future__ import annotations

import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from thermolex.llm import jaccard, lines, repeats
from thermolex.llm.components import saved
from thermolex.session import fresh_dir


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def alike_lines(found: dict[str, list[str]]) -> list[tuple[str, str]]:
    """All pairs of lines within a fifth of the longer one's words. Such lines share one of
    each one's rarest words, one more than may change, so only those are compared."""
    times = Counter(w for words in found.values() for w in set(words))
    holding, pairs = defaultdict(set), []
    for key, words in sorted(found.items(), key=lambda x: len(x[1])):
        rarest = sorted(set(words), key=lambda w: (times[w], w))[: len(words) // 4 + 1]
        bag = Counter(words)
        for other in set().union(*(holding[w] for w in rarest)):
            theirs = found[other]
            if 5 * (len(words) - len(theirs)) <= len(words) and 5 * (bag - Counter(theirs)).total() <= len(words):
                if 5 * edits(words, theirs) <= len(words):
                    pairs.append((key, other))
        for w in set(words):
            holding[w].add(key)
    return pairs


def test_removed_lines_equal_a_comparison_of_all_lines(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    places, found = defaultdict(list), {}
    for r in docs.collect():
        for i, line in enumerate((r.text or "").lower().replace("\t", " ").replace("\r", " ").split("\n")):
            words, key = line.split(" "), line.replace(" ", "")
            words = [w for w in words if w]
            if len(words) >= 5 or len(key) >= lines.MIN_CHARS:
                places[key].append((r.doc_id, i))
                found[key] = words
    group = {key: key for key in places}

    def top(key: str) -> str:
        while group[key] != key:
            key = group[key]
        return key

    for a, b in alike_lines({k: w for k, w in found.items() if len(w) >= 5}):
        group[top(a)] = top(b)
    together = defaultdict(list)
    for key, own in places.items():
        together[top(key)] += own
    want = {place for own in together.values() for place in own if place != min(own)}
    gone = lines.repeated_lines(docs.select("doc_id", "text"), fresh_dir(spark, "t")).collect()
    got = {(r.doc_id, i) for r in gone for i in r.gone}
    assert want and not got - want
    assert len(got) >= 0.99 * len(want)


def test_short_lines_go_only_if_equal(spark):
    # Made up: a line without blanks, a heading, and two lines of three words that differ in one.
    texts = ["漢字" * 12 + "\nContents\nuncommonly longish expressions", "漢字" * 12 + "\nContents\nuncommonly longish expression"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in lines.remove_lines(table, fresh_dir(spark, "t")).collect()}
    assert left == {0: texts[0], 1: "Contents\nuncommonly longish expression"}


@pytest.mark.parametrize("copies", [1, 3])
def test_links_count_every_copy_of_a_similar_text(spark, copies):
    words = [f"w{i}" for i in range(100)]
    near = " ".join([*words[:99], "other"])
    rows = [(0, near), (50, "alone here"), *[(i + 1, " ".join(words)) for i in range(copies)]]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard.near_duplicates(table, fresh_dir(spark, "t")).collect()}
    assert got == {0: (0, copies), 50: (50, 0)} | {i + 1: (0, copies) for i in range(copies)}


def shuffled(spark) -> int:
    """How many blocks of shuffled data lie on disk."""
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return sum(blocks.apply(i).isShuffle() for i in range(blocks.size()))


def shuffled_after_a_while(spark, at_most: int) -> int:
    # Spark deletes the files in the background.
    for _ in range(50):
        if shuffled(spark) <= at_most:
            break
        time.sleep(0.1)
    return shuffled(spark)


def test_saved_tables_leave_no_shuffled_data_on_disk(spark):
    before = shuffled(spark)
    table = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert len(table.collect()) == 7
    assert shuffled_after_a_while(spark, before) <= before


def test_runs_of_repeated_passages_leave_no_shuffled_data_on_disk(spark):
    # Made up: two documents that share a passage.
    passage = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"{i} {passage} {i}") for i in range(2)], "doc_id long, text string")
    before = shuffled(spark)
    marks = repeats.repeated_windows(docs, fresh_dir(spark, "t"))
    assert shuffled_after_a_while(spark, before) <= before
    assert {r.doc_id for r in marks.collect()} == {1}
