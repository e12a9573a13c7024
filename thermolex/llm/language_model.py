"""How likely texts are under a language model learnt from a corpus.

A word is spelled bit by bit, in a prefix code that gives common bytes few bits. Several
predictors each know how often a bit was 0 or 1 in one context: the last bytes, the whole
word so far, or these together with the kind of document. Contexts are hashed into tables
of a fixed size. A logistic mixer adds up the predictions with weights that depend on how
well the longest contexts are known; it learns them from all words, each with its own
occurrence left out.

Within a text, the predictions adapt to what it has said: the more often a word has stood
in it, the likelier its return. The order of the words does not matter for that, so a
text's probability follows from how often it holds each word. A word is therefore scored
once for each kind of document, whatever its number of occurrences, and a join brings the
scores to the texts.

The kind of a document is a number made from its most frequent word, which tells languages
and genres apart; its own probability is part of the text's.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from thermolex.llm.batches import text_slices

# Stands for the end of a text; no word can hold it.
END = b"\n"
KINDS = 64
# How much the corpus counts against a text's own earlier words, as a number of words.
PRIOR_WORDS = 3000.0
# Longer words are spelled in pieces of this many bytes, each starting afresh.
PIECE = 100
# Bytes of words that a task predicts at a time: few, so that its arrays stay in the cache.
BLOCK_BYTES = 12_000


@dataclass(frozen=True)
class Context:
    """The last ``length`` bytes of the word, with the document's kind or without, counted
    in a table of ``2 ** size`` places."""

    length: int
    with_kind: bool
    size: int


# From short to long: the last two say which weights mix the predictions.
CONTEXTS = (
    Context(2, False, 17),
    Context(4, False, 19),
    Context(4, True, 20),
    Context(6, False, 21),
    Context(16, False, 21),
    Context(16, True, 21),
)
STARTS = np.cumsum([0] + [1 << c.size for c in CONTEXTS])
# Added to every count before its logarithm is taken.
PRIOR = 0.4
# Logarithms are stored as whole thousandths.
STEP = 1000
# Levels of a context's knowledge: thresholds of the logarithm of its larger count.
LEVELS = np.array([-0.1, 1, 2.5, 4, 6, 9]) * STEP
# For each stored logarithm, read as an unsigned number: its level, and the logarithm with one
# occurrence less.
_LOGS = np.arange(1 << 16, dtype=np.uint16).view(np.int16)
LEVEL_OF = np.searchsorted(LEVELS, _LOGS).astype(np.uint8)
ONE_LESS = np.rint(STEP * np.log(np.maximum(np.exp(_LOGS / STEP) - PRIOR - 1, 0) + PRIOR)).astype(np.int16)
# Places whose counts travel in one row.
PART = 4096
# How often the mixer goes through all words to learn its weights, and how far one round
# moves a weight at most.
ROUNDS, MOST = 2, 0.5
# A word of a kind that holds over one in so many entries of all texts' word lists counts as
# common: at most this many can, so they fit every executor.
COMMON = 100_000


class PrefixCode:
    """Huffman's code for bytes with the given frequencies, as flat arrays of (node, bit)."""

    def __init__(self, times: np.ndarray):
        heap = [(float(n), i, [i]) for i, n in enumerate(times + 1.0)]
        heapq.heapify(heap)
        paths: list[list[int]] = [[] for _ in heap]
        node = 0
        while len(heap) > 1:
            (n, i, zero), (m, _, one) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, values in enumerate((zero, one)):
                for value in values:
                    paths[value].append(2 * node + bit)
            heapq.heappush(heap, (n + m, i, zero + one))
            node += 1
        self.sizes = np.array([len(p) for p in paths])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.steps = np.array([step for p in paths for step in reversed(p)])


def pieces(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Words as they are spelled, and the word each piece belongs to. A piece under the
    full length ends its word with a blank."""
    spelled, owner = [], []
    for i, word in enumerate(words):
        if len(word) < PIECE:
            spelled.append(word + b" ")
            owner.append(i)
        else:
            own = [word[a : a + PIECE] for a in range(0, len(word) + 1, PIECE)]
            own[-1] += b" "
            spelled += own
            owner += [i] * len(own)
    return spelled, np.array(owner, np.int64)


def blocks(spelled: list[bytes]) -> Iterator[slice]:
    begin = size = 0
    for i, piece in enumerate(spelled):
        if size + len(piece) > BLOCK_BYTES and i > begin:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(piece)
    if spelled:
        yield slice(begin, len(spelled))


def bit_places(spelled: list[bytes], kinds: np.ndarray, code: PrefixCode) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every bit of the pieces: its place in each context's table (a row per context),
    its value, and how many bits each piece has."""
    data = np.frombuffer(b"".join(spelled), np.uint8)
    lengths = np.array([len(p) for p in spelled])
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(begins, lengths)
    kind = np.repeat((kinds.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1), lengths)
    hashed, at = np.full(len(data), 17, np.uint32), {}
    for back in range(1, max(c.length for c in CONTEXTS) + 1):
        before = np.zeros(len(data), np.uint32)
        before[back:] = data[:-back]
        hashed = (hashed + np.where(place < back, np.uint32(0), before + np.uint32(1))) * np.uint32(0x2C1B3C6D)
        hashed ^= hashed >> np.uint32(15)
        at[back] = hashed
    sizes = code.sizes[data]
    ends = np.cumsum(sizes)
    steps = code.steps[np.arange(ends[-1]) + np.repeat(code.begins[data] - ends + sizes, sizes)]
    node = (steps >> 1).astype(np.uint32) * np.uint32(0x9E3779B1)
    places = np.empty((len(CONTEXTS), len(steps)), np.int64)
    for i, context in enumerate(CONTEXTS):
        own = (at[context.length] ^ kind) * np.uint32(0x2C1B3C6D) if context.with_kind else at[context.length]
        places[i] = ((np.repeat(own, sizes) ^ node) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - context.size)
        places[i] += STARTS[i]
    return places, steps & 1, np.add.reduceat(sizes, begins)


@dataclass
class Model:
    """``known``: thousandths of the logarithm of how often a bit was 0 and 1 in each place;
    ``weights`` of the contexts by the levels of the two longest. Of fixed size, whatever
    the corpus."""

    code: PrefixCode
    known: np.ndarray
    weights: np.ndarray

    def evidence(self, places: np.ndarray, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of a 1 by each context, and the set of weights. With ``seen``, the values
        of the bits, the log odds are those of the value seen, its own occurrence left out."""
        odds = np.empty(places.shape, np.float32)
        both = self.known.view(np.uint32)[:, 0]
        # The upper half of each number belongs to a 1.
        up = np.uint32(16) if seen is None else seen.astype(np.uint32) << np.uint32(4)
        gate = np.zeros(places.shape[1], np.uint8)
        for i, own in enumerate(places):
            pair = both[own]
            this, other = (pair >> up).astype(np.uint16), (pair >> (np.uint32(16) - up)).astype(np.uint16)
            this = this.view(np.int16) if seen is None else ONE_LESS[this]
            other = other.view(np.int16)
            np.subtract(this, other, out=odds[i], dtype=np.float32)
            if i >= len(CONTEXTS) - 2:
                gate = gate * np.uint8(len(LEVELS) + 1) + LEVEL_OF[np.maximum(this, other).view(np.uint16)]
        odds *= np.float32(1 / STEP)
        return odds.T, gate

    def mixed(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Log odds of a 1 by all contexts together."""
        return sum(own * weights[gate] for own, weights in zip(odds.T, self.weights.T.astype(np.float32))).astype(float)

    def slopes(self, words: list[bytes], kinds: np.ndarray, times: np.ndarray) -> np.ndarray:
        """For each set of weights, the slope of the words' log probability and its
        curvature, a column more than it has weights; each word counts ``times``."""
        spelled, owner = pieces(words)
        count = len(CONTEXTS)
        out = np.zeros((len(self.weights), count, count + 1))
        for block in blocks(spelled):
            places, bits, sizes = bit_places(spelled[block], kinds[owner[block]], self.code)
            odds, gate = self.evidence(places, bits)
            missed = 1 / (1 + np.exp(self.mixed(odds, gate)))
            weight = np.repeat(times[owner[block]], sizes) * missed
            order = np.argsort(gate, kind="stable")
            edges = np.searchsorted(gate[order], np.arange(len(out) + 1))
            x = np.array([own[order] for own in odds.T], float)
            slope, spread = weight[order], (weight * (1 - missed))[order]
            for g in np.flatnonzero(np.diff(edges)):
                own = slice(edges[g], edges[g + 1])
                out[g, :, 0] += x[:, own] @ slope[own]
                out[g, :, 1:] += (x[:, own] * spread[own]) @ x[:, own].T
        return out

    def log_probabilities(self, words: list[bytes], kinds: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability in a document of its kind."""
        spelled, owner = pieces(words)
        out = np.zeros(len(words))
        for block in blocks(spelled):
            places, bits, sizes = bit_places(spelled[block], kinds[owner[block]], self.code)
            odds, gate = self.evidence(places)
            mixed = self.mixed(odds, gate)
            against = np.where(bits == 1, -mixed, mixed)
            bit_scores = -np.maximum(against, 0) - np.log1p(np.exp(-np.abs(against)))
            np.add.at(out, owner[block], np.add.reduceat(bit_scores, np.cumsum(sizes) - sizes))
        return out


def _listed(lists: list[list], kind: pa.DataType) -> pa.ListArray:
    edges = np.cumsum([0, *map(len, lists)])
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array([x for own in lists for x in own], kind))


def word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's kind, number of tokens and bytes, and how often it holds each word."""
    for rows, texts in text_slices(batches):
        found = [Counter(text.encode("utf-8", "replace").lower().split()) for text in texts]
        kinds = [zlib.crc32(min(own, key=lambda w: (-own[w], w), default=b"")) % KINDS for own in found]
        for own in found:
            own[END] = 1
        tokens = [own.total() for own in found]
        size = [sum((len(w) + 1) * n for w, n in own.items()) for own in found]
        lists = [_listed([[*own] for own in found], pa.binary()), _listed([[*own.values()] for own in found], pa.int64())]
        arrays = [*rows.columns[:2], pa.array(kinds, pa.int32()), pa.array(tokens), pa.array(size), *lists]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "learns", "kind", "n_tokens", "n_bytes", "words", "times"])


def context_counts(units: DataFrame, code: PrefixCode) -> np.ndarray:
    """Thousandths of the logarithms of how often each place's bit was 0 and 1, over all
    words of ``units`` (``kind, word, n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * STARTS[-1])
        for batch in batches:
            spelled, owner = pieces(batch.column(1).to_pylist())
            kinds, times = batch.column(0).to_numpy(), batch.column(2).to_numpy().astype(float)
            for block in blocks(spelled):
                places, bits, sizes = bit_places(spelled[block], kinds[owner[block]], code)
                weight = np.repeat(times[owner[block]], sizes)
                for own in places:
                    np.add.at(counts, 2 * own + bits, weight)
        for part, own in enumerate(counts.reshape(-1, 2 * PART)):
            if own.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": pa.array([own.tobytes()], pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(2 * PART))
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] += np.frombuffer(counts.as_buffer(), float)
        for part, own in sums.items():
            logs = np.rint(STEP * np.log(own + PRIOR)).astype(np.int16).tobytes()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": pa.array([logs], pa.binary())})

    schema = "part int, counts binary"
    parts = units.select("kind", "word", "n").mapInArrow(count, schema).repartition("part").mapInArrow(add_up, schema)
    known = np.full((STARTS[-1] // PART, 2 * PART), round(STEP * math.log(PRIOR)), np.int16)
    for batch in parts.toArrow().to_batches():
        for part, logs in zip(batch.column(0).to_pylist(), batch.column(1)):
            known[part] = np.frombuffer(logs.as_buffer(), np.int16)
    return known.reshape(-1, 2)


def totals(units: DataFrame, sums_of: Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Adds up ``sums_of(words, kinds, times)``, ``size`` numbers, over all words of ``units``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            times = batch.column(2).to_numpy().astype(float)
            sums += sums_of(batch.column(1).to_pylist(), batch.column(0).to_numpy(), times).ravel()
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["place", "value"])

    rows = units.select("kind", "word", "n").mapInArrow(run, "place long, value double")
    out = np.zeros(size)
    for place, value in rows.groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out


def byte_counts(words: list[bytes], kinds: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often the words hold each byte, with the blank after each."""
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    return np.bincount(data, np.repeat(times, [len(w) + 1 for w in words]), minlength=256)


def fit(units: DataFrame) -> Model:
    """Learns from all of ``units``: how often (``n``) the corpus holds each word in
    documents of each kind. The mixer's weights take Newton steps on the log probability
    of all these occurrences."""
    learnt = units.where("n > 0")
    code = PrefixCode(totals(learnt, byte_counts, 256))
    count = len(CONTEXTS)
    weights = np.full(((len(LEVELS) + 1) ** 2, count), 1 / count)
    model = Model(code, context_counts(learnt, code), weights)
    shared = units.sparkSession.sparkContext.broadcast(model)
    for _ in range(ROUNDS):
        now = weights.copy()
        slopes = lambda *words: replace(shared.value, weights=now).slopes(*words)
        sums = totals(learnt, slopes, weights.size * (count + 1)).reshape(-1, count, count + 1)
        steps = np.linalg.solve(sums[:, :, 1:] + 5 * np.eye(count), sums[:, :, :1])[:, :, 0]
        steps /= np.maximum(1, np.abs(steps).max(axis=1, keepdims=True) / MOST)
        # Rounded, the weights do not show in which order the tasks' sums were added.
        weights = np.round(weights + steps, 6)
    shared.destroy()
    return replace(model, weights=weights)


def word_scores(units: DataFrame, model: Model) -> DataFrame:
    """Adds ``log_p``, the natural logarithm of the word's probability, to ``units``."""
    shared = units.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.log_probabilities(batch.column("word").to_pylist(), batch.column("kind").to_numpy())
            yield batch.append_column("log_p", pa.array(scores))

    return units.mapInArrow(run, StructType([*units.schema, StructField("log_p", DoubleType())]))


def score(docs: DataFrame, learns: Column, work_dir: str) -> DataFrame:
    """Scores every text of ``docs`` (``doc_id, text``) by a model of the texts for which
    ``learns`` is true.

    Returns ``doc_id``; ``n_tokens``, the text's words and its end; ``n_known``, those that
    the learnt texts hold; ``train_tokens``, the tokens learnt from; ``base_score``, the
    decimal logarithm of the text's probability by smoothed word frequencies alone;
    ``score``, the same by the model; and ``bits_per_byte`` by the model. Words lie between
    ASCII white space; ``A-Z`` count as lower case.

    A null text is empty: only its end is scored. Repeated rows are texts of their own, and
    further columns are ignored. Where no text is learnt from, all bits are even. Word
    lists and scores of words are stored in ``work_dir``.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", F.coalesce(learns, F.lit(False)).alias("learns"), F.col("text").cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, learns boolean, kind int, n_tokens long, n_bytes long, words array<binary>, times array<long>"
    source.mapInArrow(word_lists, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work_dir}/lists")
    lists = spark.read.parquet(f"{work_dir}/lists")
    entries = lists.select("row", "learns", "kind", F.inline(F.arrays_zip("words", "times")).alias("word", "times"))

    units = entries.groupBy("kind", "word").agg(
        F.sum(F.when(F.col("learns"), F.col("times")).otherwise(0)).alias("n"), F.count("*").alias("texts")
    )
    # A word has a row per kind of document at most, so these windows are small.
    word = Window.partitionBy("word")
    units = units.withColumn("total", F.sum("n").over(word)).withColumn("first", F.min("kind").over(word) == F.col("kind"))
    units.write.parquet(f"{work_dir}/units")
    units = spark.read.parquet(f"{work_dir}/units")
    known = F.count_if(F.col("first") & (F.col("total") > 0))
    sums = units.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), known.alias("words"), F.sum("texts").alias("entries")).first()

    word_scores(units.select("kind", "word", "total", "texts"), fit(units)).write.parquet(f"{work_dir}/scores")
    scores = spark.read.parquet(f"{work_dir}/scores")
    is_common = (F.col("texts") * COMMON > (sums.entries or 0)) & (F.length("word") <= PIECE)
    common = F.broadcast(scores.where(is_common).drop("texts"))
    near = entries.join(common, ["kind", "word"])
    far = entries.join(common.select("kind", "word"), ["kind", "word"], "left_anti").join(scores.where(~is_common).drop("texts"), ["kind", "word"])

    # A word's k-th return has the weight of its k earlier ones besides its prior weight.
    prior = PRIOR_WORDS * F.exp("log_p")
    returns = F.aggregate(F.sequence(F.lit(1), F.col("times") - 1), F.lit(0.0), lambda s, k: s + F.log(k + F.col("prior")))
    gained = F.col("log_p") + math.log(PRIOR_WORDS) + F.when(F.col("times") > 1, returns).otherwise(0.0)
    per_text = near.unionByName(far).withColumn("prior", prior).groupBy("row").agg(
        F.sum(F.when(F.col("total") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("times") * F.log10(F.col("total") + 1)).alias("base"),
        F.sum(gained).alias("gained"),
    )
    kinds = lists.groupBy("kind").agg(F.count_if("learns").alias("texts"))
    share = F.log((F.col("texts") + 1) / (F.sum("texts").over(Window.partitionBy()) + KINDS))
    kinds = F.broadcast(kinds.select("kind", share.alias("kind_score")))
    scored = lists.drop("words", "times").join(per_text, "row").join(kinds, "kind")
    spent = log_gamma(F.col("n_tokens") + PRIOR_WORDS) - math.lgamma(PRIOR_WORDS)
    scored = scored.withColumn("log_p", F.col("gained") + F.col("kind_score") - spent)
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(sums.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(sums.tokens + sums.words + 1)).alias("base_score"),
        (F.col("log_p") / math.log(10)).alias("score"),
        (-F.col("log_p") / math.log(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function by Stirling's series, exact to a double for the large
    ``x`` that occur here."""
    return (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
