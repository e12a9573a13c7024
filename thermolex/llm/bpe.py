"""Byte-pair encoding in linear time, and decoding through an offset table.

A greedy longest match does not give the pieces that merging pairs in rank order
gives. It does once every pair of neighbours is checked: a sequence of tokens is the
merged result exactly if no two neighbours would have merged across their border
before either was complete. So the encoder takes the longest token that an
Aho-Corasick automaton finds at a position and that is compatible with the token before
it, and steps back when nothing fits. A prefix has only one valid encoding, so a
position given up once is never tried again, which keeps the time linear.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolex.llm.batches import text_slices

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# str.split() also splits at these four controls, which are not white space in Unicode.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
END_OF_WORD = "\0"
# Entries that a worker remembers; beyond it the memory starts anew.
CACHE_ENTRIES = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    the byte's own Latin-1 character where that is printable, else the next free one
    from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Bpe:
    """Encoder and decoder for a tokenizer file with a byte-level BPE model whose words
    end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile(
            "(" + "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")"
        )
        self.alphabet = {b: c for b, c in enumerate(byte_characters())}

        def own(token: str) -> str:
            return token[: -len(suffix)] + END_OF_WORD if suffix and token.endswith(suffix) else token

        ids = {own(t): i for t, i in model["vocab"].items()}
        size = max([*model["vocab"].values(), *self.special.values()]) + 1
        self.left, self.right = [-1] * size, [-1] * size
        self.made_at = [-1] * size
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            a, b = ids[own(a)], ids[own(b)]
            token = ids[own("".join(merge.split(" ") if isinstance(merge, str) else merge))]
            self.left[token], self.right[token], self.made_at[token] = a, b, rank
            self.merge_rank[a, b] = rank
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

        texts = [b""] * size
        for token, i in {**model["vocab"], **self.special}.items():
            texts[i] = token.encode() + b" "
        self.blob = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))

    def compatible(self, a: int, b: int) -> bool:
        """Whether tokens ``a`` and ``b`` can stand side by side. The parts of ``a`` at
        the border existed until they merged into the next larger part; the same holds
        for ``b``. A pair of such parts that merges while both exist (the left one first
        on equal rank) would have destroyed the border."""
        known = self.pairs.get((a, b))
        if known is not None:
            return known
        never = len(self.merge_rank)
        fits, x, x_gone = True, a, never
        while x >= 0 and fits:
            y, y_gone = b, never
            while y >= 0:
                rank = self.merge_rank.get((x, y), never)
                if rank < x_gone and rank <= y_gone and rank < never:
                    fits = False
                    break
                y, y_gone = self.left[y], self.made_at[y]
            x, x_gone = self.right[x], self.made_at[x]
        if len(self.pairs) >= CACHE_ENTRIES:
            self.pairs.clear()
        self.pairs[a, b] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given in the vocabulary's byte characters."""
        size = len(word)
        options: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for end, (length, token) in self.automaton.iter(word):
            options[end - length + 1].append((length, token))
        found: list[int] = []
        ends, untried = [0], [len(options[0])]
        given_up = set()
        while ends[-1] < size:
            at = ends[-1]
            while untried[-1]:
                untried[-1] -= 1
                length, token = options[at][untried[-1]]
                if at + length not in given_up and (not found or self.compatible(found[-1], token)):
                    found.append(token)
                    ends.append(at + length)
                    untried.append(len(options[at + length]) if at + length < size else 0)
                    break
            else:
                if not found:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                given_up.add(at)
                found.pop()
                ends.pop()
                untried.pop()
        return found

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids (little-endian, four bytes each) of lower-case text without white space."""
        out = []
        for piece in WORD.findall(chunk):
            ids = self.words.get(piece)
            if ids is None:
                spelled = "".join(map(self.alphabet.__getitem__, piece.encode())) + END_OF_WORD
                ids = np.array(self.encode_word(spelled), "<i4").tobytes()
                if len(self.words) >= CACHE_ENTRIES:
                    self.words.clear()
                if len(piece) <= 64:
                    self.words[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids (little-endian, four bytes each) of a whole text. Names of special tokens
        in the text count as those tokens."""
        if "<|" in text:
            parts = self.special_pattern.split(text)
            if len(parts) > 1:
                return b"".join(
                    np.array([self.special[p]], "<i4").tobytes() if p in self.special else self.encode(p) for p in parts
                )
        if not text.isascii():
            # Lower-case letter by letter: str.lower() alone gives a final sigma by context.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        chunks = text.split() if not SEPARATOR_CONTROLS.search(text) else WHITE_SPACE.split(text)
        try:
            return b"".join(map(self.chunks.__getitem__, chunks))
        except KeyError:
            pass
        out = []
        for chunk in chunks:
            ids = self.chunks.get(chunk)
            if ids is None:
                ids = self._encode_chunk(chunk)
                if len(self.chunks) >= CACHE_ENTRIES:
                    self.chunks.clear()
                if len(chunk) <= 64:
                    self.chunks[chunk] = ids
            out.append(ids)
        return b"".join(out)

    def decode_all(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts of several id sequences laid end to end (``ends`` says where each one
        stops), as bytes laid end to end and where each text stops. Every token's text
        lies in one table with its offset; tokens are joined by spaces."""
        begin = self.offsets[ids]
        length = self.offsets[ids + 1] - begin
        stop = np.cumsum(length)
        place = np.arange(stop[-1] if len(stop) else 0) + np.repeat(begin - (stop - length), length)
        return self.blob[place], np.concatenate(([0], stop))[ends]


@lru_cache(maxsize=2)
def load(path: str) -> Bpe:
    """One encoder per worker process and file."""
    return Bpe(path)


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: ``key`` and ``ids`` (array of int).

    ``tokenizer`` is the path of a tokenizer file that every worker can open. Text is
    composed (NFC) and lower-cased first; white space only separates words. A null or
    blank text has no ids. Other columns are not read; repeated keys keep their rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for rows, texts in text_slices(batches):
            ids = [bpe.encode(t) for t in texts]
            offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(offsets, values)], ["key", "ids"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(tokens: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Adds ``decoded``, the text that the ids stand for, to ``key`` and ``ids``. Null
    ids give an empty text; an id outside the vocabulary raises an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            begin = 0
            lengths = np.array([len(x) if x.is_valid else 0 for x in batch.column(1)])
            while begin < batch.num_rows:
                # As many rows as hold a million ids, or one longer row.
                end = begin + max(1, int(np.searchsorted(np.cumsum(lengths[begin:]), 1_000_000)))
                rows = batch.slice(begin, end - begin)
                values = rows.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                ends = np.concatenate(([0], np.cumsum(lengths[begin:end])))
                data, stops = bpe.decode_all(values, ends)
                data = data.tobytes()
                texts = [data[a : max(a, b - 1)].decode() for a, b in zip(stops[:-1], stops[1:])]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["key", "ids", "decoded"])
                begin = end

    source = tokens.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    kind = source.schema["key"].dataType.simpleString()
    out = source.mapInArrow(run, f"key {kind}, ids array<int>, decoded string")
    return out.withColumnsRenamed({"key": key, "ids": ids})
