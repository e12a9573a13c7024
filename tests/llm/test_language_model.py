"""Text likelihoods: word frequencies against a plain count, probabilities that add up, and
a model that beats plain frequencies on texts it has not seen."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_root
from thermolex.llm import language_model, queries
from thermolex.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def plain_base(docs: dict, learns) -> dict:
    tokens = {i: [*WORD.findall((text or "").translate(LOWER)), "\n"] for i, text in docs.items()}
    counts = Counter(t for i, own in tokens.items() if learns(i) for t in own)
    n, v = sum(counts.values()), len(counts)
    known = {i: sum(counts[t] > 0 for t in own) for i, own in tokens.items()}
    return {i: (len(own), known[i], n, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)) for i, own in tokens.items()}


def assert_base_scores(rows, want) -> None:
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {i: w[:3] for i, w in want.items()}
    for r in rows:
        assert math.isclose(r.base_score, want[r.doc_id][3], rel_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_are_scored_and_the_model_beats_frequencies(spark, scale):
    folder = f"{data_root()}/{scale}"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.text_likelihoods(spark, folder).collect()
    learns = lambda i: zlib.crc32(str(i).encode()) % 7 != 2
    assert_base_scores(rows, plain_base(docs, learns))
    assert all(r.held_out != learns(r.doc_id) for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


@pytest.mark.parametrize("common", [language_model.COMMON, 3])
def test_odd_texts(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    rng = random.Random(4)
    docs = {i: " ".join(rng.choices(["The", "sea", "wide", "É漢", "a,b"], k=rng.randint(0, 40))) for i in range(80)}
    docs |= {100: None, 101: "", 102: "\t \x0b\n", 103: "z" * 70_000, 104: "q" * 100, 105: "sea " * 5_000, 106: "new words only"}
    rows = [(i, t, 1, "x") for i, t in docs.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, kind int, word string")
    got = language_model.score(table, table["doc_id"] % 5 != 1, fresh_dir(spark, "t")).collect()
    assert_base_scores(got, plain_base(docs, lambda i: i % 5 != 1))
    assert all(r.score < 0 and r.bits_per_byte > 0 for r in got)
    nothing = language_model.score(table, table["doc_id"] < 0, fresh_dir(spark, "t")).collect()
    assert len(nothing) == len(docs) and all(r.n_known == r.train_tokens == 0 and math.isfinite(r.score) for r in nothing)
    assert language_model.score(table.limit(0), table["doc_id"] > 0, fresh_dir(spark, "t")).count() == 0


def test_bits_of_all_next_bytes_add_up_to_one():
    rng = np.random.default_rng(2)
    code = language_model.PrefixCode(rng.integers(0, 1000, 256))
    known = rng.integers(-900, 5000, (language_model.STARTS[-1], 2)).astype(np.int16)
    weights = rng.normal(size=((len(language_model.LEVELS) + 1) ** 2, len(language_model.CONTEXTS)))
    model = language_model.Model(code, known, weights)
    places, bits, sizes = language_model.bit_places([b"th" + bytes([b]) for b in range(256)], np.zeros(256, int), code)
    odds, gate = model.evidence(places)
    mixed = np.einsum("ij,ij->i", odds, weights[gate])
    scores = -np.logaddexp(0, np.where(bits == 1, -mixed, mixed))
    start = code.sizes[ord("t")] + code.sizes[ord("h")]
    ends = np.cumsum(sizes)
    total = sum(math.exp(scores[end - size + start : end].sum()) for end, size in zip(ends, sizes))
    assert math.isclose(total, 1, rel_tol=1e-5)


def test_long_words_are_spelled_without_loss():
    words = [b"", b"a", b"b" * 99, b"c" * 100, b"d" * 101, b"e" * 250]
    spelled, owner = language_model.pieces(words)
    joined = [b"".join(p for p, o in zip(spelled, owner) if o == i) for i in range(len(words))]
    assert joined == [w + b" " for w in words] and max(map(len, spelled)) <= language_model.PIECE


def test_byte_code_and_weights_learn_from_every_word(spark):
    rng = random.Random(8)
    # The letters of the rarest words show in the code only if no word is left out.
    rows = [(i % 5, f"{rng.choice('aeiou')}{i:x}".encode(), 1 + i % 3) for i in range(30_000)] + [(7, b"\xc3\x89" * 9, 1)]
    units = spark.createDataFrame(rows, "kind int, word binary, n long").repartition(6)
    model = language_model.fit(units)
    kinds, words, times = np.array([r[0] for r in rows]), [r[1] for r in rows], np.array([r[2] for r in rows], float)
    counts = Counter()
    for word, n in zip(words, times):
        counts.update({b: n * k for b, k in Counter(word + b" ").items()})
    code = language_model.PrefixCode(np.array([counts[b] for b in range(256)]))
    assert (model.code.steps == code.steps).all()
    # Even weights, moved by what all words say, in one process.
    weights = np.full(model.weights.shape, 1 / len(language_model.CONTEXTS))
    for _ in range(language_model.ROUNDS):
        sums = language_model.replace(model, weights=weights).slopes(words, kinds, times)
        steps = [np.linalg.solve(own[:, 1:] + 5 * np.eye(len(own)), own[:, 0]) for own in sums]
        weights = weights + [s / max(1, abs(s).max() / language_model.MOST) for s in steps]
    assert np.allclose(model.weights, weights, atol=1e-4)
