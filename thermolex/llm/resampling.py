"""Drawing the documents of a corpus that look most like a target text collection.

Runs of words are hashed into buckets by CRC-32. A bucket's gain says how much more often
the target uses it than the corpus, and a document weighs the sum of its gains. Adding
Gumbel noise to the weights and taking the highest scores draws documents without
replacement, with a probability that grows with their weight.

A CRC is linear: the checksum of a string is the exclusive or of one contribution per byte,
which depends only on the byte and its distance from the end, and of a constant for the
length. So the checksums of all features of many texts come from one table lookup per byte
and one reduction over the features' spans.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolex.llm.batches import text_slices

# Distances from the end that the table covers; longer spans are folded in such blocks.
BLOCK = 64
SLICE_CHARS = 1_000_000


def contributions(block: int = BLOCK) -> np.ndarray:
    """What a byte value at a distance from the end adds to a checksum, by both."""
    table = np.empty((block, 256), np.uint32)
    for away in range(block):
        zeros = zlib.crc32(bytes(away + 1))
        table[away] = [zlib.crc32(bytes([value]) + bytes(away)) ^ zeros for value in range(256)]
    return table


TABLE = contributions()
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def advance(state: np.ndarray) -> np.ndarray:
    """The share of earlier bytes in a checksum after one more block: a checksum's four
    bytes act like text bytes at the start of that block."""
    out = np.zeros_like(state)
    for i in range(4):
        out ^= TABLE[BLOCK - 1 - i][(state >> np.uint32(8 * i)) & np.uint32(255)]
    return out


def span_checksums(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of ``data[begin:end]`` for non-empty spans, which may overlap."""
    if not len(begins):
        return np.zeros(0, np.uint32)
    sizes = ends - begins
    edges = np.cumsum(sizes)
    # For each byte of each span, how many bytes of the span follow it.
    after = np.repeat(edges, sizes) - np.arange(1, edges[-1] + 1)
    parts = TABLE[after % BLOCK, data[np.repeat(ends, sizes) - 1 - after]]
    starts = np.zeros(edges[-1], bool)
    starts[edges - sizes] = True
    if sizes.max() <= BLOCK:
        return np.bitwise_xor.reduceat(parts, edges - sizes) ^ LENGTHS[sizes]
    # A span's blocks end at whole distances from its end; only its first may be shorter.
    block_starts = np.flatnonzero(starts | (after % BLOCK == BLOCK - 1))
    blocks = np.bitwise_xor.reduceat(parts, block_starts)
    counts = -(-sizes // BLOCK)
    first = np.cumsum(counts) - counts
    state = blocks[first] ^ LENGTHS[sizes - (counts - 1) * BLOCK]
    rows = np.flatnonzero(counts > 1)
    for i in range(1, counts.max()):
        rows = rows[counts[rows] > i]
        state[rows] = advance(state[rows]) ^ blocks[first[rows] + i] ^ LENGTHS[BLOCK]
    return state


def _lower_case_words() -> np.ndarray:
    """The byte that stands for each byte of a text: ``A-Z`` in lower case; letters, digits
    and bytes beyond ASCII as they are; 0 for all others, which separate words."""
    out = np.zeros(256, np.uint8)
    out[128:] = np.arange(128, 256)
    for value in b"0123456789abcdefghijklmnopqrstuvwxyz":
        out[value] = value
    for value in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        out[value] = value + 32
    return out


LETTERS = _lower_case_words()


def word_runs(texts: list[str], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of 1 to ``longest`` words as ``data, begins, ends`` and the text each is
    from. In ``data`` the words of a text follow each other with one space between."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    raw = LETTERS[np.frombuffer(b"\0".join([*encoded, b""]), np.uint8)]
    sizes = np.array([len(t) + 1 for t in encoded])
    inside = np.concatenate(([0], raw != 0, [0])).astype(np.int8)
    turns = np.flatnonzero(np.diff(inside)).reshape(-1, 2)
    text = np.searchsorted(np.cumsum(sizes), turns[:, 0], side="right")
    # Keep each word's bytes and the one byte after it, which becomes the space.
    kept = raw != 0
    kept[turns[:, 1]] = True
    data = raw[kept]
    data[data == 0] = 32
    ends = np.cumsum(turns[:, 1] - turns[:, 0] + 1) - 1
    begins = ends - (turns[:, 1] - turns[:, 0])
    runs = []
    for n in range(1, longest + 1):
        count = max(0, len(text) - n + 1)
        same = np.flatnonzero(text[:count] == text[n - 1 :][:count])
        runs.append((begins[same], ends[same + n - 1], text[same]))
    return data, *map(np.concatenate, zip(*runs))


def hashed_runs(texts: list[str], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every run of words."""
    data, begins, ends, text = word_runs(texts, longest)
    return (span_checksums(data, begins, ends) % np.uint32(buckets)).astype(np.int64), text


def _texts(docs: DataFrame, *more) -> DataFrame:
    return docs.select(*more, F.col("text").cast("string").alias("text"))


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for _, texts in text_slices(batches, max_chars=SLICE_CHARS):
            counts += np.bincount(hashed_runs(texts, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in _texts(docs).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down, by bucket."""
    n, m = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((float(t + 1) * n) / (float(s + 1) * m) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, by_bucket: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, max_chars=SLICE_CHARS):
            bucket, text = hashed_runs(texts, longest, len(by_bucket))
            features = np.bincount(text, minlength=len(texts))
            weight = np.zeros(len(texts), np.int64)
            np.add.at(weight, text, by_bucket[bucket])
            words = features if longest == 1 else np.bincount(word_runs(texts, 1)[3], minlength=len(texts))
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, (words, features, weight))], names)

    names = ["doc_id", "n_words", "n_features", "weight"]
    source = _texts(docs, "doc_id")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    work_dir: str,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document of ``docs``
    (``doc_id, text``); ``rank`` counts the drawn ones from 1 and is null for the others.

    Of the documents with at least ``least_words`` words, ``percent`` of 100 are drawn,
    rounded down: those with the highest scores, the smaller ``doc_id`` first on a tie. The
    noise of a document depends on ``seed`` and its id alone, so a draw can be repeated.

    Null and empty texts have no features, weight 0 and are never drawn. Rows that repeat a
    document are documents of their own. An empty ``target`` gives every bucket the gain of
    an even spread; an empty ``docs`` gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    weighed = weigh(docs, gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)), longest)
    own = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(own, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", (F.col("weight") + noise).cast("long"))
    scored = scored.withColumn("eligible", F.col("n_words") >= least_words)
    # Sorted by ranges over all tasks: a row's place is its place in its part of the table
    # and the size of the parts before it, so no task has to see all rows.
    ordered = scored.orderBy(F.desc("eligible"), F.desc("score"), "doc_id")
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{work_dir}/ordered")
    stored = spark.read.parquet(f"{work_dir}/ordered")
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    parts = stored.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("eligible").alias("eligible")).orderBy("part").collect()
    quota = sum(p.eligible for p in parts) * percent // 100
    before, begins = 0, []
    for p in parts:
        begins.append((p.part, before))
        before += p.n
    first = F.broadcast(spark.createDataFrame(begins, "part long, before long"))
    ranked = stored.withColumn("part", part).join(first, "part").withColumn("rank", F.col("before") + within + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= quota, F.col("rank")).alias("rank"))
