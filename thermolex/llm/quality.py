"""Telling prose from junk by how far a document's statistics lie from its language.

For each language the whole corpus gives two reference histograms: classes of characters,
and the most common words. Prose follows both closely; shouted, symbol-ridden, listed or
repetitive text does not. The distance is Jensen-Shannon's, between 0 and 1. A short text
strays from any reference by chance, so word statistics only count from a minimum length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolex.llm.batches import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# The words that characterise a language: its most frequent ones, above a least share.
COMMON_WORDS = 60
COMMON_SHARE = 1e-4
CLASSES = 7


def character_classes() -> np.ndarray:
    """Class of every code point below U+3000: 0 lower-case letter, 1 upper-case letter,
    2 other letter or mark, 3 digit, 4 white space, 5 punctuation of prose, 6 the rest.
    Later code points count as other letters."""
    out = np.full(0x3001, 6, np.uint8)
    for code in range(0x3000):
        c = chr(code)
        kind = 0 if c.islower() else 1 if c.isupper() else 2 if c.isalpha() else 3 if c.isdigit() else 4 if c.isspace() else 6
        out[code] = 5 if c in ".,;:!?'\"()-" else kind
    out[0x3000] = 2
    return out


CLASS_OF = character_classes()


def class_counts(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.bincount(CLASS_OF[np.minimum(codes, 0x3000)], minlength=CLASSES)


def divergence(counts: np.ndarray, references: np.ndarray) -> float:
    """Smallest Jensen-Shannon distance (square root, base 2) of counts to the rows of
    ``references``, which are shares; 1 for no counts."""
    if not counts.sum() or not len(references):
        return 1.0 if len(references) else 0.0
    p = counts / counts.sum()
    middle = (references + p) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(references > 0, references * np.log2(references / middle), 0)
    return float(np.sqrt(max(0.0, parts.sum(axis=1).min() / 2)))


@dataclass(frozen=True)
class References:
    """Shares per language: character classes, and common words with all others last."""

    classes: np.ndarray
    words: tuple[dict[str, int], ...]
    shares: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class Limits:
    """Largest distances of prose, and the words a text needs for each comparison."""

    classes: float = 0.25
    words: float = 0.43
    min_words_classes: int = 20
    min_words_words: int = 40


def language_references(docs: DataFrame) -> References:
    """Histograms per value of ``lang`` over all documents. What comes to the driver are
    the common words of each language only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, max_chars=16_000_000):
            words: dict[str, Counter] = {}
            for lang, text in zip(rows.column(0).to_pylist(), texts):
                own = words.setdefault(lang or "", Counter())
                own.update(WORD.findall(text.lower()))
                # Under keys that no word can have: they hold a blank.
                own.update({f"class {i}": int(n) for i, n in enumerate(class_counts(text))})
            for lang, own in words.items():
                arrays = [pa.array([lang] * len(own), pa.string()), pa.array([*own], pa.string()), pa.array([*own.values()])]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "word", "n"])

    source = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    counts = source.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    is_class = F.col("word").contains(" ")
    totals = counts.where(~is_class).groupBy("lang").agg(F.sum("n").alias("total"))
    # At most one over the share of words of a language can be this common: few to rank.
    # One row per language, as many as the result has: joining them by shuffle would send all
    # words of a language to one task.
    common = counts.join(F.broadcast(totals), "lang").where(is_class | (F.col("n") >= COMMON_SHARE * F.col("total")))
    kind = Window.partitionBy("lang", is_class)
    ranked = common.withColumn("rank", F.row_number().over(kind.orderBy(F.desc("n"), "word")))
    table = ranked.where((F.col("rank") <= COMMON_WORDS) | is_class).toPandas()
    classes, words, shares = [], [], []
    for _, own in table.groupby("lang"):
        marked = own["word"].str.contains(" ")
        by_class = np.zeros(CLASSES)
        by_class[own["word"][marked].str[6:].astype(int)] = own["n"][marked]
        common = own[~marked].sort_values("rank")
        listed = common["n"].to_numpy(float)
        classes.append(by_class / by_class.sum())
        words.append({w: i for i, w in enumerate(common["word"])})
        shares.append(np.append(listed, own["total"].iloc[0] - listed.sum()) / own["total"].iloc[0])
    return References(np.array(classes).reshape(-1, CLASSES), tuple(words), tuple(shares))


def repeated_words(words: list[str], size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found at least twice in the text."""
    count = len(words) - size + 1
    if count < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for i in range(size):
        windows = (windows ^ codes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    begins = np.flatnonzero(times[place] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.add.at(edges, begins + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def assess(docs: DataFrame, references: References, limits: Limits = Limits()) -> DataFrame:
    """One row per document: ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, class_distance, word_distance, base_failed, kept``.

    ``base_failed`` marks texts under ten words or with more than a fifth of their words
    in repeated five-word windows. The others are kept unless a distance to every
    language exceeds its limit. A null text is empty and fails.
    """

    def measure(text: str) -> tuple:
        words = WORD.findall(text)
        n = len(words)
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        repeated = repeated_words(words)
        by_class = divergence(class_counts(text), references.classes)
        lower = Counter(map(str.lower, words))
        by_word = 1.0
        for index, shares in zip(references.words, references.shares):
            counts = np.zeros(len(shares))
            for word, i in index.items():
                counts[i] = lower.get(word, 0)
            counts[-1] = n - counts.sum()
            by_word = min(by_word, divergence(counts, shares[None]))
        failed = n < 10 or 100 * repeated > 20 * n
        strange = (n >= limits.min_words_classes and by_class > limits.classes) or (
            n >= limits.min_words_words and by_word > limits.words
        )
        chars = len(text) - sum(map(text.count, BLANKS))
        symbols = sum(map(text.count, SYMBOLS))
        return n, chars, symbols, len(lines) - len(set(lines)), repeated, by_class, by_word, failed, not failed and not strange

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed", "kept"]
    kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            columns = zip(*map(measure, texts))
            arrays = [pa.array(list(c), k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *arrays], ["doc_id", *names])

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sql = ["long"] * 5 + ["double"] * 2 + ["boolean"] * 2
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, " + ", ".join(map(" ".join, zip(names, sql)))
    return source.mapInArrow(run, schema)
