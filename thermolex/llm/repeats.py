"""Removing passages that already stand in an earlier document, to the byte.

A passage counts as repeated when a string of ``LENGTH`` bytes starts in two documents.
Sorting every suffix of a corpus would move it many times over, so suffixes are sampled by
a difference cover, one that the text itself chooses: of every window of ``LENGTH`` bytes
the least hashed ``GRAM``-byte string is an anchor, so equal windows share their anchor at
the same place. Windows with one anchor form a run.

1. Runs are sorted by anchor and name (a hash of the run's text). Next to an equal name
   from an earlier document, all windows of a run are repeated.
2. Where only the anchor is shared, the run is repeated in part at most: the step recurs on
   its single windows, each named by its own hash. The runs travel as text and are taken
   apart where they meet; only those with a very common anchor are taken apart before.

Each task first settles what it can among its own documents and sends on one row per name,
so a passage found in a third of all documents does not pile up anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from thermolex.llm.batches import text_slices
from thermolex.session import write_and_free

LENGTH = 50
GRAM = 16
# Bytes hashed at a time, characters of text held at a time, and rows that a task gathers
# before it sends them on.
BLOCK = 1 << 18
SLICE_CHARS = 1_000_000
ROWS_PER_FLUSH = 500_000
# An anchor with more different runs than this is common: its runs meet window by window.
RUNS_PER_ANCHOR = 64
# Bits kept of anchors and of run names, which only count together; windows keep all.
ANCHOR_BITS, NAME_BITS = 40, 48

U = np.uint64
BASE = 0x9E3779B97F4A7C15
SETTLED, OPEN, COMMON = 0, 1, 2
MARKS = "doc_id long, begin long, size long, state long, anchor long"


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + LENGTH + 1, base % 2**64, U)
    out[0] = 1
    return np.cumprod(out, dtype=U)


POWER, INVERSE = _powers(BASE), _powers(pow(BASE, -1, 2**64))
BYTE_CODE = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * U(2) + U(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


class Hashes:
    """Hashes of all substrings of a block of bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate((np.zeros(1, U), np.cumsum(BYTE_CODE[data] * POWER[: len(data)], dtype=U)))

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[begin]) * INVERSE[begin] + (end - begin).astype(U))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    out, span = values, 1
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[: len(out) - (width - span)], out[width - span :]) if width > span else out


def runs(data: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows in a block that holds texts end to end: anchor hash, name, first
    window and number of windows. ``text_of`` numbers the text of each byte."""
    count = len(data) - LENGTH + 1
    if count < 1:
        return tuple(np.zeros(0, kind) for kind in (U, U, np.int64, np.int64))
    hashes = Hashes(data)
    places = np.arange(len(data) - GRAM + 1)
    anchor = _window_minimum(hashes.of(places, places + GRAM), LENGTH - GRAM + 1)
    inside = text_of[:count] == text_of[LENGTH - 1 :]
    new = (anchor[1:] != anchor[:-1]) | (text_of[1:count] != text_of[: count - 1]) | (inside[1:] != inside[:-1])
    begin = np.flatnonzero(np.concatenate(([True], new)))
    end = np.append(begin[1:], count)
    begin, end = begin[inside[begin]], end[inside[begin]]
    return anchor[begin], hashes.of(begin, end + LENGTH - 1), begin, end - begin


def _blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts end to end in overlapping blocks: bytes, number of each byte's text, and
    its place there. Every window lies wholly in exactly one block."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    text_of = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    for at in range(0, max(1, len(data) - LENGTH + 1), BLOCK):
        part = slice(at, at + BLOCK + LENGTH - 1)
        yield data[part], text_of[part], place[part]


def _first(groups: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The first of ``docs`` in each row's group; equal groups lie together, by doc."""
    starts = np.flatnonzero(groups)
    return docs[starts][np.cumsum(groups) - 1]


def _changes(*columns: np.ndarray) -> np.ndarray:
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for c in columns:
        out[1:] |= c[1:] != c[:-1]
    return out


def _squeeze(columns: list[np.ndarray]) -> bytes:
    """Columns byte by byte, all first bytes first: equal high bytes then compress away."""
    return b"".join(np.ascontiguousarray(c, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)


def _expand(rows: list[bytes], width: int) -> list[np.ndarray]:
    parts = [np.frombuffer(r, np.uint8).reshape(width, 8, -1).transpose(0, 2, 1) for r in rows]
    return list(np.ascontiguousarray(np.concatenate(parts, axis=1)).view("<u8")[:, :, 0])


def _flushes(rows_of: Callable, send: Callable, size_of: Callable, limit: int) -> Callable:
    """A function over Arrow batches that gathers rows up to ``limit`` and sends them on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in rows_of(batches):
            rows.append(row)
            held += size_of(row)
            if held >= limit:
                yield send(rows)
                rows, held = [], 0
        if held:
            yield send(rows)

    return run


def _deal(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the numbers of its rows."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        yield b, order[edges[b] : edges[b + 1]]


def _marks(*columns: np.ndarray) -> pa.Table:
    names = ["doc_id", "begin", "size", "state", "anchor"]
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], names)


def _settle_runs(texts: DataFrame, buckets: int) -> DataFrame:
    """Step 1: marks for runs that are repeated as a whole, or may be in part."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows, slice_texts in text_slices(batches, max_chars=SLICE_CHARS):
            ids = rows.column(0).to_numpy()
            for data, text_of, place in _blocks([t.encode() for t in slice_texts]):
                anchor, name, begin, size = runs(data, text_of)
                short = anchor & U((1 << ANCHOR_BITS) - 1), name & U((1 << NAME_BITS) - 1)
                yield *short, ids[text_of[begin]], place[begin], size

    def send(rows: list[tuple]) -> pa.RecordBatch:
        anchor, name, doc, begin, size = (np.concatenate(c) for c in zip(*rows))
        order = np.lexsort((doc, name, anchor))
        anchor, name, doc, begin, size = (c[order] for c in (anchor, name, doc, begin, size))
        new_name = _changes(anchor, name)
        done = doc > _first(new_name, doc)
        rank = np.cumsum(new_name)
        common = ~done & (rank - _first(_changes(anchor), rank) >= RUNS_PER_ANCHOR)
        state = np.where(common, COMMON, SETTLED)
        local = done | common
        out: list[list] = [[], [], []]
        for b, own in _deal((anchor % U(buckets)).astype(np.int64), buckets):
            on, here = own[~local[own]], own[local[own]]
            sent = _squeeze([c[on] for c in (anchor, name, doc, begin, size)])
            for column, value in zip(out, (b, sent, _squeeze([c[here] for c in (doc, begin, size, state)]))):
                column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, (pa.int64(), pa.binary(), pa.binary()))], ["bucket", "sent", "local"])

    def settle(table: pa.Table) -> pa.Table:
        anchor, name, doc, begin, size = _expand(table["sent"].to_pylist(), 5)
        doc = doc.view(np.int64)
        order = np.lexsort((doc, name, anchor))
        anchor, name, doc, begin, size = (c[order] for c in (anchor, name, doc, begin, size))
        new_name, new_anchor = _changes(anchor, name), _changes(anchor)
        state = np.full(len(doc), -1)
        if len(doc):
            starts, group = np.flatnonzero(new_anchor), np.cumsum(new_anchor) - 1
            names = np.add.reduceat(new_name.astype(np.int64), starts)
            shared = (names > 1) & (np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts))
            # Of a common anchor, runs of other documents may have stayed where they were found.
            state = np.where(names >= RUNS_PER_ANCHOR, COMMON, np.where(shared, OPEN, -1))[group]
            state[doc > _first(new_name, doc)] = SETTLED
        marked = state >= 0
        found = (doc[marked], begin[marked], size[marked], state[marked], np.where(state == OPEN, anchor, U(0))[marked])
        local = _expand(table["local"].to_pylist(), 4)
        return _marks(*(np.concatenate(c) for c in zip(found, (*local, np.zeros(len(local[0]), U)))))

    spread = _flushes(sampled, send, lambda row: len(row[0]), ROWS_PER_FLUSH)
    return texts.mapInArrow(spread, "bucket long, sent binary, local binary").groupBy("bucket").applyInArrow(settle, MARKS)


def _settle_windows(marked: DataFrame, buckets: int) -> DataFrame:
    """Step 2: marks for the repeated windows of runs that are not settled."""

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row, (doc_id, packed) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                data = _unpack(packed)
                begin, size, state, anchor = _marked(batch.column(2), row)
                known = state == OPEN
                spans = zip(begin[known].tolist(), size[known].tolist())
                texts = [data[b : b + n + LENGTH - 1] for b, n in spans]
                runs_sent = (anchor[known].view(U), np.full(known.sum(), doc_id), begin[known], size[known])
                begin, size = begin[~known], size[~known]
                wanted = np.unique(np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum()))
                names, view = [np.zeros(0, U)], np.frombuffer(data, np.uint8)
                for at in range(0, len(data) if len(wanted) else 0, BLOCK):
                    own = wanted[(wanted >= at) & (wanted < at + BLOCK)] - at
                    names.append(Hashes(view[at : at + BLOCK + LENGTH - 1]).of(own, own + LENGTH))
                yield runs_sent, texts, (np.concatenate(names), np.full(len(wanted), doc_id), wanted)

    def send(rows: list[tuple]) -> pa.RecordBatch:
        anchor, doc, begin, size = (np.concatenate(c) for c in zip(*(r[0] for r in rows)))
        texts = [t for r in rows for t in r[1]]
        name, window_doc, window = (np.concatenate(c) for c in zip(*(r[2] for r in rows)))
        order = np.lexsort((window_doc, name))
        name, window_doc, window = name[order], window_doc[order], window[order]
        done = window_doc > _first(_changes(name), window_doc)
        by_run = dict(_deal((anchor % U(buckets)).astype(np.int64), buckets))
        by_window = dict(_deal((name % U(buckets)).astype(np.int64), buckets))
        none, out = np.zeros(0, np.int64), [[], [], [], [], []]
        for b in sorted({*by_run, *by_window}):
            run, own = by_run.get(b, none), by_window.get(b, none)
            on, here = own[~done[own]], own[done[own]]
            values = (
                b,
                _squeeze([c[run] for c in (doc, begin, size)]),
                b"".join([texts[i] for i in run]),
                _squeeze([c[on] for c in (name, window_doc, window)]),
                _squeeze([c[here] for c in (window_doc, window)]),
            )
            for column, value in zip(out, values):
                column.append(value)
        arrays = [pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(out)]
        return pa.RecordBatch.from_arrays(arrays, ["bucket", "runs", "texts", "windows", "local"])

    def settle(table: pa.Table) -> pa.Table:
        name, doc, window = ([c] for c in _expand(table["windows"].to_pylist(), 3))
        for packed, text in zip(table["runs"], table["texts"]):
            docs, begins, sizes = (c.view(np.int64) for c in _expand([packed.as_py()], 3))
            data = np.frombuffer(text.as_buffer(), np.uint8)
            ends = np.cumsum(sizes + LENGTH - 1)
            at = 0
            while at < len(docs):  # as many runs as fit in a block
                start = ends[at] - sizes[at] - LENGTH + 1
                to = max(at + 1, int(np.searchsorted(ends, start + BLOCK, side="right")))
                size, first = sizes[at:to], ends[at:to] - sizes[at:to] - LENGTH + 1 - start
                inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                place = np.repeat(first, size) + inside
                name.append(Hashes(data[start : ends[to - 1]]).of(place, place + LENGTH))
                doc.append(np.repeat(docs[at:to], size).view(U))
                window.append((np.repeat(begins[at:to], size) + inside).view(U))
                at = to
        name, doc, window = np.concatenate(name), np.concatenate(doc).view(np.int64), np.concatenate(window)
        order = np.lexsort((doc, name))
        name, doc, window = name[order], doc[order], window[order]
        done = doc > _first(_changes(name), doc)
        local = _expand(table["local"].to_pylist(), 2)
        doc, window = np.concatenate((doc[done], local[0].view(np.int64))), np.concatenate((window[done], local[1])).view(np.int64)
        order = np.lexsort((window, doc))
        doc, window = doc[order], window[order]
        # Windows that follow each other make one mark.
        first = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (window[1:] != window[:-1] + 1)))[: len(doc)])
        size = np.diff(np.append(first, len(doc)))
        nothing = np.zeros(len(first))
        return _marks(doc[first], window[first], size, nothing, nothing)

    spread = _flushes(opened, send, lambda row: len(row[0][0]) + len(row[2][0]) // 4 + 1, ROWS_PER_FLUSH // 4)
    schema = "bucket long, runs binary, texts binary, windows binary, local binary"
    return marked.mapInArrow(spread, schema).groupBy("bucket").applyInArrow(settle, MARKS)


def _packed(texts: DataFrame) -> DataFrame:
    """``texts`` with compressed ``text``, as they have to move to meet their marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for rows, slice_texts in text_slices(batches, max_chars=SLICE_CHARS):
            packed = pa.array([press.compress(t.encode()) for t in slice_texts], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), packed, *rows.columns[2:]], rows.schema.names)

    kinds = StructType([StructField(f.name, BinaryType() if f.name == "text" else f.dataType) for f in texts.schema])
    return texts.mapInArrow(run, kinds)


def _unpack(packed: pa.Scalar) -> bytes:
    return zstandard.decompress(packed.as_py())


def _with_marks(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    listed = marks.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "size", "state", "anchor")).alias("marks"))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return _packed(docs).join(listed, "doc_id", how).select("doc_id", "text", "marks", *others)


def _marked(column: pa.Array, row: int) -> list[np.ndarray]:
    value = column[row]
    names = ("begin", "size", "state", "anchor")
    return [value.values.field(n).to_numpy() if value.is_valid else np.zeros(0, np.int64) for n in names]


def repeated_windows(docs: DataFrame, folder: str) -> DataFrame:
    """Marks (``doc_id, begin, size`` and settled state): every window of ``LENGTH`` bytes, from the first
    one's place on, whose bytes also start in a document with a smaller id. ``folder`` is
    a new folder on shared storage for what the first step finds."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    write_and_free(_settle_runs(docs.select("doc_id", "text"), buckets), folder)
    found = spark.read.schema(MARKS).parquet(folder)
    single = _settle_windows(_with_marks(docs, found.where(F.col("state") != SETTLED), "inner"), buckets)
    return found.where(F.col("state") == SETTLED).unionByName(single)


def remove_repeats(docs: DataFrame, folder: str, carry: bool = False) -> DataFrame:
    """Every document without the bytes that lie in a repeated window: ``doc_id, n_bytes,
    n_removed, n_spans`` (maximal removed runs) and ``kept``, the remaining bytes, which
    may begin or end inside a character.

    ``docs`` has unique ``doc_id`` (long) and ``text``. Other columns are not read, unless
    ``carry`` asks for the whole input row in the column ``row``.
    Repeats are judged on the input texts. A null text is empty. Rows that repeat exactly
    are treated alike, and a document never repeats itself.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for row, packed in enumerate(rows.column(1)):
                data = np.frombuffer(_unpack(packed), np.uint8)
                begin, size, _, _ = _marked(rows.column(2), row)
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + size + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *arrays, *rows.columns[3:]], schema.names)

    others = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")] if carry else []
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *others)
    marks = repeated_windows(texts.select("doc_id", "text").where("doc_id is not null and text is not null"), folder)
    schema = StructType([StructField("doc_id", LongType())])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    schema = schema.add("kept", BinaryType())
    schema = schema.add(texts.schema["row"]) if carry else schema
    return _with_marks(texts, marks, "left").mapInArrow(cut, schema)
