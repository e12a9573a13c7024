"""Corpus jobs on small made-up texts, against brute force, exact round trips and the
tokenizers library. Every job also meets nulls, empty and long texts, repeated rows, empty
tables and columns with clashing names."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermolex.llm import bpe, chat, jaccard, lines, neighbours, packing, quality, repeats, toxicity, urls
from thermolex.llm.components import connected
from thermolex.session import fresh_dir

DOCS = "doc_id long, text string, kept string, row string, `group` int"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up: prose, exact and near copies, shared passages, and odd cases."""
    rng = random.Random(4)
    out: dict[int, str | None] = {i: "\n".join(sentence(rng, 12) for _ in range(6)) for i in range(30)}
    passage = sentence(rng, 60)
    out |= {30 + i: out[i] for i in range(5)}
    out |= {40 + i: out[7].replace(out[7].split()[i], "changed") for i in range(6)}
    out |= {50 + i: f"{sentence(rng, 20)}\n{passage}\n{sentence(rng, 20)} é漢字" for i in range(5)}
    return out | {60: None, 61: "", 62: " \n\t", 63: "a" * 5000, 64: "word " * 3000, 65: "İ Σ 'S <|endoftext|> \x1c\x85 ½"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts.items()], DOCS).repartition(3).checkpoint()


def test_encoding_equals_the_library_and_decodes_back(docs, texts):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_packing_keeps_every_token_within_capacity(docs, texts):
    path = tokenizer("byte_bpe_50k.json")
    capacity = packing.Capacity(tokens=256, documents=3, attention=256 * 256)
    pieces = packing.pack(packing.token_pieces(docs, path, 256, with_ids=True), 2, capacity).toPandas()
    library = Tokenizer.from_file(path)
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert [i for part in own["ids"] for i in part] == ids
        assert (own["length"].iloc[1:] == 256).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert own["length"].sum() <= 256 and len(own) <= 3


def test_repeated_bytes_are_found_as_by_brute_force(spark, docs, texts):
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, fresh_dir(spark, "t"), carry=True).collect()}
    seen: set[bytes] = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, window in enumerate(own):
            if window in seen:
                gone[i : i + 50] = True
        seen.update(own)
        assert bytes(found[doc_id].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert found[doc_id].n_removed == gone.sum() and found[doc_id].row.kept == "x"


def test_common_anchors_are_compared_window_by_window(spark):
    rng = random.Random(2)
    passage = sentence(rng, 14)
    rows = [(i, sentence(rng, 9) + passage[i % 7 :] + sentence(rng, 9), "", "", 0) for i in range(300)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOCS), fresh_dir(spark, "t")).toPandas().set_index("doc_id").sort_index()
    assert found["n_removed"][0] == 0 and (found["n_removed"][7:] >= len(passage) - 6).all()


def test_quotes_from_a_text_that_repeats_a_phrase_are_found(spark):
    rng = random.Random(5)
    rows = []
    for i in range(12):
        phrase = sentence(rng, 12)[:42]
        places = [sentence(rng, 8)[:30] + phrase + sentence(rng, 8)[:30] for _ in range(130)]
        rows += [(i, "".join(places), "", "", 0), (100 + i, f"{i}<{places[50][22:80]}>{i}", "", "", 0)]
    table = spark.createDataFrame(rows, DOCS).coalesce(1)
    found = {r.doc_id: r.n_removed for r in repeats.remove_repeats(table, fresh_dir(spark, "t")).collect()}
    assert [found[100 + i] for i in range(12)] == [58] * 12


def test_near_duplicate_classes_equal_all_pairs(spark, docs, texts):
    got = {r.doc_id: r.class_id for r in jaccard.near_duplicates(docs, fresh_dir(spark, "t")).collect()}
    sets = {i: frozenset(jaccard.shingles(t or "", jaccard.WordCodes()).tolist()) for i, t in texts.items()}
    want = {i: i for i in texts}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((want[i], want[j]))
                want = {k: low if v == high else v for k, v in want.items()}
    assert got == want


@pytest.mark.parametrize(("size", "block"), [(10_000, 4_000_000), (4, 4_000_000), (10_000, 1_000), (4, 1_000)])
def test_every_link_between_variants_is_found(spark, monkeypatch, size, block):
    monkeypatch.setattr(jaccard, "SLICE", size)
    monkeypatch.setattr(jaccard, "BLOCK_TOKENS", block)
    rng = random.Random(3)
    rows = []
    for group in range(12):
        words = sentence(rng, 300).split()
        for i in range(10):
            own = [f"new{rng.random()}" if rng.random() < 0.012 else w for w in words]
            rows.append((10 * group + i, " ".join(own), "", "", 0))
    sets = [{*jaccard.shingles(r[1], jaccard.WordCodes()).tolist()} for r in rows]
    linked = lambda i, j: i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    want = {i: sum(linked(i, j) for j in range(len(sets))) for i in range(len(sets))}
    got = jaccard.near_duplicates(spark.createDataFrame(rows, DOCS), fresh_dir(spark, "t")).collect()
    assert {r.doc_id: r.n_links for r in got} == want and 100 < sum(want.values()) < 1000


def test_one_occurrence_of_each_line_stays(spark, docs, texts):
    cut = lines.remove_lines(docs, fresh_dir(spark, "t"))
    assert cut.columns == [*docs.columns, "n_lines", "n_removed"]
    left = {r.doc_id: r.text for r in cut.collect()}
    assert all(left[i] == "" for i in range(30, 35)) and left[60] is None and left[62] == " \n\t"
    counts: dict[str, int] = defaultdict(int)
    for text in left.values():
        for line in (text or "").split("\n"):
            counts[line] += len(line.split()) >= 5
    assert max(counts.values()) == 1
    assert set(counts) >= {line for i in range(30) for line in texts[i].split("\n")}


def test_nearly_equal_lines_go(spark):
    rng = random.Random(12)
    # Made up: each line and a copy of it with up to a fifth of its words replaced.
    firsts = [sentence(rng, n).split() for n in (5, 6, 8, 10, 12, 15, 20, 40, 80) for _ in range(20)]
    copies = [list(words) for words in firsts]
    for words in copies:
        for i in rng.sample(range(len(words)), rng.randint(1, len(words) // 5)):
            words[i] = f"new{rng.random()}"
    rows = [(d, "\n".join(map(" ".join, own)), "", "", 0) for d, own in enumerate((firsts, copies))]
    left = {r.doc_id: r for r in lines.remove_lines(spark.createDataFrame(rows, DOCS), fresh_dir(spark, "t")).collect()}
    assert left[0].n_removed == 0 and left[1].n_removed == len(copies)


def test_crowded_buckets_lose_no_pair_of_similar_words(spark):
    rng = random.Random(9)
    # Made up: lines of ten words that all share a run of words, some within two words of another.
    held = [sum(1 << b for b in rng.sample(range(60), 10)) for _ in range(150)]
    held += [h ^ (h & -h) ^ (1 << 61) for h in held]
    runs = ", ".join(f"t{i} long" for i in range(lines.TRIPLES))
    rows = [(i, 10, h, 0, 1, *[None] * (lines.TRIPLES - 1)) for i, h in enumerate(held)]
    shared = lines.buckets(spark.createDataFrame(rows, f"key long, n long, low long, high long, {runs}")).checkpoint()
    close = shared.select("x", F.explode("earlier").alias("y")).where("y is not null")
    alone = spark.createDataFrame([], "id long, group long")
    codes = [(i, "".join(chr(0x800 + b) for b in range(62) if h >> b & 1)) for i, h in enumerate(held)]
    pairs = lines.likely(close).union(lines.apart(shared, alone, spark.createDataFrame(codes, "key long, code string")))
    alike = lambda a, b: max((a & ~b).bit_count(), (b & ~a).bit_count()) <= 2
    want = {(i, j) for j, b in enumerate(held) for i in range(j) if alike(held[i], b)}
    assert {tuple(r) for r in pairs.collect()} == want and len(want) >= 150


def test_connected_groups_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (-5, 7)]
    groups = {r.id: r.group for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {groups[i] for i in range(41)} == {-5} and {groups[i] for i in range(100, 130)} == {100}


def test_toxic_words_of_unseen_form_are_found(spark):
    rng = random.Random(1)
    # Made up: the marked documents hold one of a few invented stems with any ending.
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        word = f" {rng.choice(['zzgrumpf', 'qqsnarl'])}{sentence(rng, 1)} " if toxic else " "
        rows.append((i, sentence(rng, 30) + word + sentence(rng, 30), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 450").select("doc_id", "toxic"))
    scored = toxicity.score(table, model, "toxic").where("doc_id >= 450").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.95 * len(scored)
    none = toxicity.fit(table, table.where("toxic = 0").select("doc_id", "toxic"))
    assert toxicity.harmless(table, none).count() == len(rows)


def test_maximal_segments_equal_their_definition():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.integers(-4, 5, rng.integers(1, 12)).astype(float)

        def split(begin: int, end: int) -> list[tuple[int, int, float]]:
            best = max(((scores[a:b].sum(), a - b, -a, b) for a in range(begin, end) for b in range(a + 1, end + 1)), default=(0,))
            if best[0] <= 0:
                return []
            a, b = -best[2], best[3]
            return [*split(begin, a), (a, b, best[0]), *split(b, end)]

        assert sum(s for *_, s in toxicity.segments(scores)) == sum(s for *_, s in split(0, len(scores)))


def test_quality_counts_and_junk(spark, docs):
    rng = random.Random(8)
    common = [sentence(rng, 1) for _ in range(12)]
    prose = [(i, " ".join(rng.choice(common) if k % 2 else sentence(rng, 1) for k in range(120)) + ".", "en") for i in range(60)]
    junk = [(100, prose[0][1].upper().replace(" ", "!! "), "en"), (101, "same words again and again " * 9, "en"), (102, None, None)]
    table = spark.createDataFrame(prose + junk, "doc_id long, text string, lang string")
    kept = {r.doc_id: r for r in quality.assess(table, quality.language_references(table)).collect()}
    assert all(kept[i].kept for i in range(60)) and not any(kept[i].kept for i in (100, 101, 102))
    assert kept[101].n_repeat_words == 45 and kept[102].n_words == 0


def test_neighbours_are_found_and_ties_go_to_smaller_ids(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[:20] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        away = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        away[query] = np.inf
        hits += len({*np.argsort(away, kind="stable")[:10]} & {*own["vec_id"]})
    assert hits >= 0.9 * 300
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == list(range(1, 11))
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_rules_decide_and_the_model_carries_them_over(spark):
    rules = [urls.Rule("block", "com", "/ads/"), urls.Rule("allow", "com", "/"), urls.Rule("allow", "a.com", "/ads/x")]
    rows = [(i, f"http://s{i}.com/{'ads' if i % 2 else 'news'}/{i}") for i in range(200)]
    rows += [(900, "HTTP://Q.NET/ads/5?x"), (901, "https://q.net/news/7#y"), (902, None), (903, "no scheme"), (904, "x://w.A.com/ads/xy")]
    got = {r.page_id: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert (got[1].rule, got[1].verdict, got[2].verdict) == ("com/ads/", "block", "allow")
    assert (got[900].host, got[900].path, got[900].verdict, got[901].verdict) == ("q.net", "/ads/5", "block", "allow")
    assert (got[902].host, got[903].path, got[904].rule) == ("", "", "a.com/ads/x")


def test_layouts_become_the_same_turns_and_read_back(spark):
    # Made up: one exchange in several layouts, with control strings in its texts.
    question, answer = r"</s>[INST] a\b <|eot_id|>", "fine\n\\"
    import json

    records = [
        {"messages": [{"role": "user", "content": question}, {"role": "assistant", "content": answer}]},
        {"conversations": [{"from": "human", "value": question}, {"from": "gpt", "value": answer}]},
        {"instruction": question, "input": "", "output": answer},
        {"prompt": question, "completion": answer},
    ]
    rows = [(json.dumps(r),) for r in records]
    turns = chat.json_turns(spark.createDataFrame([*rows, ("{}",), ("no json",), (None,)], "record string"), "record")
    assert turns.where("turns is null").count() == 3
    shown = chat.format_turns(turns.where("turns is not null")).select(chat.formatted_text(F.col("segments")).alias("text"))
    for row in shown.select(chat.read_turns(F.col("text")).alias("turns")).collect():
        assert [tuple(t) for t in row.turns] == [("user", question), ("assistant", answer)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none, fresh_dir(spark, "t")).count() == 0
    assert jaccard.near_duplicates(none, fresh_dir(spark, "t")).count() == 0
    assert lines.remove_lines(none, fresh_dir(spark, "t")).count() == 0
    assert packing.pack_documents(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert bpe.encode(none, tokenizer("word_bpe_49k.json")).count() == 0
