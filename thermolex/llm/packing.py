"""Packing tokenised documents into training sequences by vector best fit.

Every piece of a document takes three resources of a sequence: tokens, one of its
document places, and attention cost (the square of the piece's length, as attention
stays within a document). A piece goes to the open sequence that has room in all three
and is left with the smallest weighted norm of unused capacity; a new sequence is opened
when none has room.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolex.llm.batches import text_slices
from thermolex.llm.bpe import byte_characters

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space before a space, or at the end of a text: cutting at spaces could then
# separate white space that belongs to one token.
JOINED_SPACE = re.compile(r"\s |\s\Z")
CACHE_ENTRIES = 500_000
# Documents that one task packs: enough that its last, unfilled sequences do not count.
DOCUMENTS_PER_TASK = 5_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and how much each resource's unused part weighs."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


class PieceEncoder:
    """Byte-level BPE with a memory of what has been encoded: text cut at single spaces
    encodes piece by piece, as no token continues across a space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a text, little-endian, four bytes each; names of special tokens in
        the text count as those tokens."""
        if any(t in text for t in self.special) or JOINED_SPACE.search(text):
            return np.array(self.bpe.encode(text, allowed_special="all"), "<u4").tobytes()
        first, *rest = text.split(" ")
        out = [np.array(self.bpe.encode_ordinary(first), "<u4").tobytes()]
        for word in rest:
            ids = self.known.get(word)
            if ids is None:
                ids = np.array(self.bpe.encode_ordinary(" " + word), "<u4").tobytes()
                if len(self.known) >= CACHE_ENTRIES:
                    self.known.clear()
                if len(word) <= 64:
                    self.known[word] = ids
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=2)
def load(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, tokens: int = 2048, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, if
    wanted, ``ids``.

    A document is its ids followed by ``end_id`` (a null or empty text is ``end_id``
    alone). Only documents longer than ``tokens`` are cut, into pieces of exactly that
    length but for the first one, which takes the rest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for rows, texts in text_slices(batches):
            out: list[list] = [[], [], [], [], [], []]
            for doc_id, text in zip(rows.column(0).to_pylist(), texts):
                ids = encoder.encode(text) + end
                size = len(ids) // 4
                cuts = [0, *range((size - 1) % tokens + 1, size + 1, tokens)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    data = ids[4 * a : 4 * b]
                    values = (doc_id, piece, a, b - a, zlib.crc32(data), np.frombuffer(data, "<i4") if with_ids else None)
                    for column, value in zip(out, values):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
            arrays = [pa.array(x, k) for x, k in zip(out, kinds)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(arrays[: 5 + with_ids], names[: 5 + with_ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece. Longest pieces are placed first."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights) / limits**2
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths.min(initial=capacity.tokens)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room = np.empty((len(lengths), 3))
    number = np.empty(len(lengths), np.int64)
    open_count = made = 0
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        left = room[:open_count] - need
        norm = np.where((left >= 0).all(axis=1), (left * left) @ weights, np.inf)
        best = int(norm.argmin()) if open_count else -1
        if best < 0 or norm[best] == np.inf:
            if (need > limits).any():
                raise ValueError(f"a piece of {lengths[i]} tokens exceeds what a sequence holds")
            best = open_count
            room[best], number[best] = limits, made
            made += 1
            open_count += 1
        sequence[i], offset[i] = number[best], capacity.tokens - room[best, 0]
        room[best] -= need
        if room[best, 0] < smallest or room[best, 1] < 1:  # full: its place goes to the last open one
            open_count -= 1
            room[best], number[best] = room[open_count], number[open_count]
    return sequence, offset


def pack(pieces: DataFrame, groups: int, capacity: Capacity = Capacity()) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have ``doc_id, piece`` and
    ``length``.

    Pieces are dealt by hash to ``groups`` tasks that pack independently, so each task's
    work is bounded and only its last sequences stay partly empty. The result depends on
    the pieces alone, not on their order.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(table["length"].to_numpy(), capacity)
        table = table.append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence))
        return table.append_column("offset", pa.array(offset)).drop_columns(["_group"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(run, f"{names}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), with_ids: bool = False) -> DataFrame:
    """Tokenises and packs every document; one row per piece with its place and, if wanted,
    its token ids."""
    groups = max(1, ceil(docs.count() / DOCUMENTS_PER_TASK))
    return pack(token_pieces(docs, tokenizer, capacity.tokens, with_ids=with_ids), groups, capacity)
