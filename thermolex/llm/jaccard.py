"""Near-duplicate documents by a chosen-path join on their word shingles.

Two documents are linked when the sets of their runs of five words overlap by at least
0.8 (Jaccard). Comparing all pairs is out of reach; instead each set is sent down a path of
sampled tokens: at every step it joins the sets whose token of least hash is the same.
Similar sets take the same step with a probability equal to their similarity. A bucket
that is small enough is compared directly, a larger one is split by another step. Several
independent runs bring the chance of missing a pair near zero.

Pairs never leave the task that compares them, as a group of near copies has a number of
pairs that grows with its square. A bucket yields one row per document: how many links it
has there, and one document that it is grouped with. A pair that meets in several runs
counts in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolex.llm.batches import text_slices
from thermolex.llm.components import connected

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RUNS = 10
STEPS = 3
SMALL_BUCKET = 200
# A bucket that no step splits further is compared in slices of about so many sets, each
# with each.
SLICE = 10_000
# Bytes of a set's sketch; two sketches agree on about the sets' similarity of them.
SKETCH = 128
# The sketch's error is 0.035 at a similarity of 0.8: this margin is over three times that.
MARGIN = 0.12
CACHE_ENTRIES = 400_000
# Similar sets are verified in blocks of at most so many tokens and sets, each block with
# each; only a larger set is a block of its own.
BLOCK_TOKENS = 4_000_000
BLOCK_SETS = 2_000
# Cells of the table of sets by tokens that is filled at a time.
CELLS = 4_000_000

U = np.uint64
_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 2**63, RUNS * STEPS + SKETCH, dtype=np.uint64) * U(2) + U(1)
OFFSETS = _random.integers(0, 2**63, RUNS * STEPS + SKETCH, dtype=np.uint64)


class WordCodes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


def shingles(text: str, codes: WordCodes) -> np.ndarray:
    """Sorted hashes of all runs of five words, without case; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, U)
    own = np.fromiter(map(codes.__getitem__, words), U, len(words))
    width = min(SHINGLE_WORDS, len(words))
    out = np.zeros(len(words) - width + 1, U)
    for i in range(width):
        out = (out ^ own[i : i + len(out)]) * U(0x9E3779B97F4A7C15)
        out ^= out >> U(29)
    return np.unique(out)


def least(tokens: np.ndarray) -> np.ndarray:
    """For each hash function, the least hash among the tokens."""
    out = np.full(len(FACTORS), 2**64 - 1, U)
    for at in range(0, len(tokens), 1024):
        part = tokens[None, at : at + 1024] * FACTORS[:, None] + OFFSETS[:, None]
        out = np.minimum(out, (part ^ (part >> U(32))).min(axis=1))
    return out


def paths(docs: DataFrame) -> DataFrame:
    """Per document with words: ``doc_id``, ``copy_of`` (hash of its shingle set),
    ``path`` (the steps of all runs), ``sketch`` and ``tokens`` (size of the set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for rows, texts in text_slices(batches):
            out: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(rows.column(0).to_pylist(), texts):
                tokens = shingles(text, codes)
                if len(tokens):
                    low = least(tokens)
                    steps = low[: RUNS * STEPS].view(np.int64)
                    sketch = (low[RUNS * STEPS :] & U(255)).astype(np.uint8).tobytes()
                    whole = xxhash.xxh3_128_digest(tokens.tobytes())
                    for column, value in zip(out, (doc_id, whole, steps, sketch, len(tokens))):
                        column.append(value)
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.int64())
            names = ["doc_id", "copy_of", "path", "sketch", "tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names)

    return docs.mapInArrow(run, "doc_id long, copy_of binary, path array<long>, sketch binary, tokens long")


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of whole buckets, from batches sorted by ``bucket``, and where each bucket of more
    than one row begins and ends."""

    def cut(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        bucket = rows["bucket"].to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
        ranges = np.stack([edges[:-1], edges[1:]], axis=1)
        return rows, ranges[np.diff(edges) > 1]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        last = batch["bucket"][-1].as_py()
        if last == held[0]["bucket"][0].as_py():
            continue  # one bucket so far
        rows = pa.Table.from_batches(held)
        end = int(np.searchsorted(rows["bucket"].to_numpy(), last))  # it may go on in the next batch
        yield cut(rows.slice(0, end))
        held = rows.slice(end).to_batches()
    if held:
        yield cut(pa.Table.from_batches(held))


def unmet(i: int, others: np.ndarray, sides: np.ndarray, met: np.ndarray) -> np.ndarray:
    """Those of the ``others`` that row ``i`` is to be compared with here. Where two parts of
    a larger group meet, sides 1 and 2, only pairs across them count; ``met`` holds the buckets
    of earlier runs, in which a pair may have met already."""
    fresh = ((sides[others] != sides[i]) | (sides[i] == 0)).all(axis=1) & (met[others] != met[i]).all(axis=1)
    return others[fresh]


def merge(label: np.ndarray, i: int, others: np.ndarray) -> None:
    """Gives row ``i``, the ``others`` and all that share a label with them one label."""
    labels = np.unique(label[np.append(others, i)])
    for old in labels[1:]:
        label[label == old] = labels[0]


def alike(sketches: np.ndarray, sides: np.ndarray, met: np.ndarray) -> np.ndarray:
    """Labels of a bucket's rows: the same for rows that are linked, directly or through
    others, by pairs whose sketches allow that they are similar."""
    label = np.arange(len(sketches))
    for i in range(len(sketches) - 1):
        agree = (sketches[i + 1 :] == sketches[i]).sum(axis=1)
        others = np.flatnonzero(agree >= (SIMILARITY - MARGIN) * SKETCH) + i + 1
        if len(others) and len(others := unmet(i, others, sides, met)):
            merge(label, i, others)
    return label


def shared_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two of the sets have in common."""
    sizes = [len(s) for s in sets]
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # One column for each token that several sets hold.
    kept = times[place] > 1
    column, owner = (np.cumsum(times > 1) - 1)[place[kept]], np.repeat(np.arange(len(sets)), sizes)[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.int32)
    columns = int((times > 1).sum())
    width = min(max(columns, 1), max(1, CELLS // len(sets)))
    for at in range(0, columns, width):
        begin, end = np.searchsorted(column, (at, at + width))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[begin:end], column[begin:end] - at] = 1
        common += (holds @ holds.T).astype(np.int32)
    return common


def verified(sets: list[np.ndarray], copies: np.ndarray, sides: np.ndarray, met: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels of linked rows, as ``alike`` has them but by the whole sets, and the number of
    documents that each row is linked to."""
    common = shared_tokens(sets)
    size = np.array([len(s) for s in sets])
    label, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    for i in range(len(sets) - 1):
        own = common[i, i + 1 :]
        others = np.flatnonzero(own >= SIMILARITY * (size[i] + size[i + 1 :] - own)) + i + 1
        if len(others) and len(others := unmet(i, others, sides, met)):
            merge(label, i, others)
            links[i] += copies[others].sum()
            links[others] += copies[i]
    return label, links


def bucket_rows(sets: DataFrame) -> DataFrame:
    """The buckets in which each set (``id, path, sketch, tokens, copies``) meets others:
    ``bucket, id, side, met`` (its buckets in the runs before) and the set's figures."""
    step = lambda run, n: F.col("path")[run * STEPS + n]
    runs = F.array(*[F.struct(F.lit(r).alias("run"), *[step(r, n).alias(f"s{n}") for n in range(STEPS)]) for r in range(RUNS)])
    rows = sets.select("id", F.explode(runs).alias("at")).select("id", "at.*").withColumn("bucket", F.xxhash64("run", "s0"))
    for n in range(1, STEPS + 1):
        # Sets that are alone need no comparison; large buckets take another step.
        sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        rows = rows.join(sizes, "bucket")
        if n < STEPS:
            deeper = F.when(F.col("size") > SMALL_BUCKET, F.xxhash64("bucket", f"s{n}")).otherwise(F.col("bucket"))
            rows = rows.withColumn("bucket", deeper).drop("size")
    # A run in which a set was alone, or that is still to come, has a value that no other set has.
    own = Window.partitionBy("id")
    at = lambda r: F.max(F.when(F.col("run") == r, F.col("bucket"))).over(own)
    met = F.array(*[F.coalesce(F.when(F.col("run") > r, at(r)), F.xxhash64(F.lit(r), "id")) for r in range(RUNS - 1)])
    rows = rows.select("bucket", "id", "size", met.alias("met"))
    # Every slice of a large bucket meets every other one, and itself, in a bucket of its own.
    parts = F.ceil(F.col("size") / SLICE)
    rows = rows.select("bucket", "id", "met", F.pmod(F.xxhash64("id"), parts).alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    bucket = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    rows = rows.select(bucket.alias("bucket"), "id", side.alias("side"), "met")
    return rows.join(sets.select("id", "sketch", "tokens", "copies"), "id")


def dealt(rows: DataFrame) -> DataFrame:
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, "bucket").sortWithinPartitions("bucket")


def numbers(rows: pa.Table, name: str) -> np.ndarray:
    """A column of equally long lists as a table of numbers."""
    return rows[name].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def candidates(sets: DataFrame) -> DataFrame:
    """Groups of sets that may be similar: ``bucket`` (one per group, or per two blocks of a
    large one), ``id, sides, met, copies``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ranges in whole_buckets(batches):
            sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
            sides, met, tokens = rows["side"].to_numpy()[:, None], numbers(rows, "met"), rows["tokens"].to_numpy()
            found: list[tuple] = []  # row, first row of its group, blocks that meet, own side
            for begin, end in ranges:
                label = alike(sketches[begin:end], sides[begin:end], met[begin:end])
                first, place, times = np.unique(label, return_inverse=True, return_counts=True)
                for group in np.flatnonzero(times > 1):
                    members = np.flatnonzero(place == group) + begin
                    weight = np.cumsum(tokens[members] + BLOCK_TOKENS // BLOCK_SETS)
                    block = (weight - 1) // BLOCK_TOKENS
                    blocks = np.unique(block)
                    for x, y in combinations_with_replacement(blocks, 2):
                        inside = (block == x) | (block == y)
                        half = np.where(x == y, 0, np.where(block[inside] == x, 1, 2))
                        found += zip(members[inside], repeat(first[group] + begin), repeat(x), repeat(y), half)
            if found:
                row, first, x, y, half = np.array(found, np.int64).T
                chosen = rows.select(["bucket", "id", "met", "copies"]).take(pa.array(row)).combine_chunks()
                keys = np.stack([chosen["bucket"].to_numpy(), rows["id"].to_numpy()[first], x, y], axis=1)
                names = [xxhash.xxh3_64_intdigest(k.tobytes()) for k in keys]
                both = np.stack([sides[row, 0], half], axis=1).astype(np.int32)
                columns = {
                    "bucket": pa.array(np.array(names, U).view(np.int64)),
                    "id": chosen["id"],
                    "sides": pa.array(list(both), pa.list_(pa.int32())),
                    "met": chosen["met"],
                    "copies": chosen["copies"],
                }
                yield from pa.table(columns).to_batches()

    return dealt(bucket_rows(sets)).mapInArrow(compare, "bucket long, id long, sides array<int>, met array<long>, copies long")


def confirmed(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, links, first`` of the sets in ``groups`` whose whole shingle sets, of 32-bit
    hashes, are similar enough to others: the number of documents linked to it there, and the
    first set of those it is linked with, directly or through others."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for rows, texts in text_slices(batches):
            tokens = [np.unique(shingles(t, codes) >> U(32)).astype(np.uint32).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(tokens, pa.binary())], ["id", "shingles"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ranges in whole_buckets(batches):
            ids, copies, sides, met = rows["id"].to_numpy(), rows["copies"].to_numpy(), numbers(rows, "sides"), numbers(rows, "met")
            held = rows["shingles"].combine_chunks()
            out: list[tuple] = []
            for begin, end in ranges:
                tokens = [np.frombuffer(x.as_buffer(), np.uint32) for x in held[begin:end]]
                label, links = verified(tokens, copies[begin:end], sides[begin:end], met[begin:end])
                linked = np.flatnonzero(links)
                out.append((ids[begin:end][linked], links[linked], ids[begin:end][label[linked]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "links", "first"])

    wanted = groups.select(F.col("id").alias("doc_id")).distinct()
    known = docs.join(wanted, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(sets, "id long, shingles binary")
    return dealt(groups.join(known, "id")).mapInArrow(check, "id long, links long, first long")


def near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, class_id`` (the least id among the documents that are linked, directly or
    through others) and ``n_links`` of every document.

    ``n_links`` counts the other documents that are linked to this one, exact copies among
    them. ``doc_id`` (long) must be unique; rows that repeat exactly count as copies.
    Null and blank texts are alone. ``folder`` is a new folder on shared storage.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    paths(texts.where("doc_id is not null and text is not null")).write.parquet(folder)
    found = spark.read.parquet(folder)
    figures = [F.min(c).alias(c) for c in ("path", "sketch", "tokens")]
    sets = found.groupBy("copy_of").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), *figures).checkpoint()
    links = confirmed(texts, candidates(sets).checkpoint()).checkpoint()
    groups = connected(links.select(F.col("id").alias("a"), F.col("first").alias("b")))
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = sets.select("copy_of", "id", "copies").join(groups, "id", "left").join(degrees, "id", "left")
    classes = classes.select(
        "copy_of",
        F.coalesce("group", "id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    known = found.select("doc_id", "copy_of").join(classes, "copy_of").select("doc_id", "class_id", "n_links").distinct()
    return (
        texts.select("doc_id")
        .join(known, "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
