"""Finding toxic passages by maximum-scoring segments.

Every token has a log-odds score: how much more often it stands in documents labelled
toxic than in others. Rare tokens lean on Dirichlet priors, the shares of toxic documents
among words with the same beginning, so unseen inflections of a known word still count.
One linear scan finds all maximal segments of high total score. By extreme-value theory
the best segment of ``n`` harmless tokens reaches a score ``s`` about ``n * exp(-rate * s)``
times, which tells a significant passage from chance in texts of any length.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolex.llm.batches import text_slices

TOKEN = re.compile(r"\w+")
# Labelled documents that the model learns from, at most.
TRAINING_ROWS = 50_000
SLOTS = 1 << 21
BEGINNINGS = (4, 6, 8)
PRIOR_DOCUMENTS = 2.0
# Taken from every token's score, so that harmless text scores below zero.
DRIFT = 1.0
CACHE_ENTRIES = 400_000


def slots(word: str) -> list[int]:
    """Places in the count tables of a word's beginnings, shortest first, and the word."""
    parts = [f"{n} {word[:n]}" for n in BEGINNINGS if n < len(word)] + [word]
    return [zlib.crc32(part.encode()) % SLOTS for part in parts]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (begin, end, score), in linear time: each new
    positive token joins the nearest earlier segment that begins lower and ends lower,
    with all between them."""
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float]] = []  # begin, end, total before, total after
    lower: list[int] = []  # for each, the nearest earlier one with a lower total before
    for i in np.flatnonzero(scores > 0).tolist():
        begin, end, low, high = i, i + 1, total[i], total[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = lower[j]
            if j < 0 or found[j][3] >= high:
                found.append((begin, end, low, high))
                lower.append(j)
                break
            begin, low = found[j][0], found[j][2]
            del found[j:], lower[j:]
    return [(begin, end, float(high - low)) for begin, end, low, high in found]


@dataclass
class Model:
    """Documents per slot without and with the label, and the calibration; of fixed size,
    whatever the corpus."""

    clean: np.ndarray
    toxic: np.ndarray
    base: float
    rate: float = 1.0
    intercept: float = -20.0
    slope: float = 0.0

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def word_score(self, word: str) -> float:
        share = self.base
        for slot in slots(word):
            toxic = float(self.toxic[slot])
            share = (toxic + PRIOR_DOCUMENTS * share) / (float(self.clean[slot]) + toxic + PRIOR_DOCUMENTS)
        return math.log(share / (1 - share) * (1 - self.base) / self.base) - DRIFT

    def token_scores(self, words: list[str]) -> np.ndarray:
        out = []
        for word in words:
            score = self.known.get(word)
            if score is None:
                score = self.word_score(word)
                if len(self.known) >= CACHE_ENTRIES:
                    self.known.clear()
                self.known[word] = score
            out.append(score)
        return np.array(out)

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """Significant passages as (first word, word after the last, significance)."""
        if not 0 < self.base < 1:
            return []
        words = TOKEN.findall(text.lower())
        expected = math.log(max(len(words), 1))
        found = ((a, b, self.rate * s - expected) for a, b, s in segments(self.token_scores(words)))
        return [x for x in found if x[2] > 0]

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(min(700.0, -(self.intercept + self.slope * evidence))))


def _texts(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *more)


def _sampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The training documents with their label. The sample is small and of bounded size,
    so it is broadcast and the texts stay where they are read."""
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    fold = (F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)) == 0).alias("calibrates")
    return _texts(docs).join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic", fold)


def chance_rate(scores: np.ndarray, times: np.ndarray) -> float:
    """The rate at which high segments grow rarer in harmless text: the positive root of
    ``sum(share * exp(rate * score)) = 1`` over its tokens, between 0.1 and 5."""
    low, high = 0.1, 5.0
    for _ in range(60):
        rate = (low + high) / 2
        if times @ np.exp(rate * scores) > times.sum():
            high = rate
        else:
            low = rate
    return low


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from ``labels`` (``doc_id, toxic``) of ``docs``. At most ``TRAINING_ROWS``
    labels are used, those whose id has the smallest hash: three quarters of them to count
    words, the rest to turn evidence into probability. Without labels of both kinds the
    model finds nothing toxic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SLOTS + 1), np.int64)  # the last slot counts documents
        for rows, texts in text_slices(batches):
            for text, toxic in zip(texts, rows.column(2).to_pylist()):
                places = {p for word in set(TOKEN.findall(text.lower())) for p in slots(word)}
                counts[int(toxic > 0), [*places, SLOTS]] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], ["slot", "clean", "toxic"])

    sample = _sampled(docs, labels)
    table = sample.where("not calibrates").mapInArrow(count, "slot long, clean long, toxic long").groupBy("slot")
    table = table.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = np.zeros((2, SLOTS + 1), np.float32)
    # As columns, and narrow ones: the driver holds a row per slot, whatever the corpus.
    narrow = table.select(*[F.col(c).cast("int").alias(c) for c in ("slot", "clean", "toxic")])
    for batch in narrow.toArrow().to_batches():
        slot, *own = (column.to_numpy() for column in batch.columns)
        counts[:, slot] = own
    documents = counts[:, SLOTS]
    model = Model(counts[0, :SLOTS], counts[1, :SLOTS], float(documents[1] / max(1.0, documents.sum())))
    if not 0 < model.base < 1:
        return model
    calibrating = sample.where("calibrates")
    model.rate = _chance_rate(model, calibrating.where("toxic <= 0"))
    return _calibrate(model, calibrating)


def _chance_rate(model: Model, harmless: DataFrame) -> float:
    """The chance rate of the token scores, rounded to tenths, of harmless documents."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: Counter = Counter()
        for _, texts in text_slices(batches):
            for text in texts:
                times.update(np.rint(10 * model.token_scores(TOKEN.findall(text.lower()))).tolist())
        yield pa.RecordBatch.from_arrays([pa.array([*times], pa.float64()), pa.array([*times.values()], pa.int64())], ["score", "n"])

    table = harmless.mapInArrow(tally, "score double, n long").groupBy("score").agg(F.sum("n").alias("n")).toPandas()
    return chance_rate(table["score"].to_numpy(float) / 10, table["n"].to_numpy(float))


def _calibrate(model: Model, sample: DataFrame) -> Model:
    """Fits how evidence turns into a probability, by Newton steps on the sample."""
    known = score(sample, model, "toxic").select("evidence", "toxic").toPandas()
    x = np.column_stack([np.ones(len(known)), known["evidence"]])
    y = (known["toxic"].to_numpy() > 0).astype(float)
    weights, ridge = np.zeros(2), np.diag([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    model.intercept, model.slope = map(float, weights)
    return model


def harmless(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is under ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, texts in text_slices(batches):
            scores = (model.probability(sum(x[2] for x in model.passages(t))) for t in texts)
            yield rows.filter(pa.array([s < limit for s in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def score(docs: DataFrame, model: Model, *keep: str) -> DataFrame:
    """Every document's ``score`` (probability of a toxic label), ``evidence`` (summed
    significance of its toxic passages) and ``passages`` (first word, word after the
    last, significance). Null and empty texts have no passages and get the score of a
    text without any."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("significance", pa.float64())]))
        for rows, texts in text_slices(batches):
            found = [model.passages(t) for t in texts]
            evidence = [sum(x[2] for x in f) for f in found]
            listed = [[dict(zip(("begin", "end", "significance"), x)) for x in f] for f in found]
            scores = [model.probability(e) for e in evidence]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *rows.columns[2:], pa.array(scores), pa.array(evidence, pa.float64()), pa.array(listed, kind)],
                ["doc_id", *keep, "score", "evidence", "passages"],
            )

    own = "".join(f", `{name}` {kinds[name]}" for name in keep)
    schema = f"doc_id {kinds['doc_id']}{own}, score double, evidence double, passages array<struct<begin:int,end:int,significance:double>>"
    return _texts(docs, *keep).mapInArrow(run, schema)
