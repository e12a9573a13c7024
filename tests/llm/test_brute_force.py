"""Quality figures, chat layouts and digests against plain Python."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from thermolex.llm import chat, quality
from thermolex.llm.queries import chat_digests


@pytest.mark.parametrize("layout", chat.LAYOUTS, ids=lambda layout: chat.shape_text(layout.shape))
def test_layouts_have_the_fingerprint_of_their_records(spark, layout):
    fill = lambda s: {k: fill(v) for k, v in s.items()} if isinstance(s, dict) else [fill(s[0])] if isinstance(s, list) else "text"
    record = json.dumps(fill(layout.shape))
    row = spark.range(1).select(chat.fingerprint(F.parse_json(F.lit(record))).alias("hash")).first()
    assert row.hash == chat.shape_hash(layout.shape)


def test_columns_of_an_unknown_layout_are_refused(spark):
    with pytest.raises(ValueError, match="no layout"):
        chat.column_turns(spark.sql("select 1 id, 'x' question"), keep=["id"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chat_digests_equal_the_turns_of_the_table(spark, folder):
    rows = spark.read.parquet(f"{data_root()}/{folder}/conversations.parquet")
    turns = defaultdict(list)
    for r in rows.collect():
        # Nulls come first in Spark's order.
        turns[r.conv_id].append(tuple((v is not None, v) for v in (r.turn, r.role, r.text)))
    want = {}
    for conv, own in turns.items():
        read = [(role[1] or "", text[1] or "") for _, role, text in sorted(own)]
        learned = "".join(text for role, text in read if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in read)
        want[conv] = (len(read), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_digests(rows).collect()}
    assert want and got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_figures_equal_plain_counts(spark, folder):
    docs = spark.read.parquet(f"{data_root()}/{folder}/documents.parquet")

    def figures(text: str) -> tuple:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)})
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed

    want = Counter((r.doc_id, *figures(r.text or "")) for r in docs.collect())
    found = quality.assess(docs, quality.language_references(docs)).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found)
    assert want and got == want and not any(r.kept and r.base_failed for r in found)


def test_common_words_of_each_language_are_the_most_frequent(spark):
    # Made up: two languages, one of them null, and a table without rows.
    texts = [("x", "b a a A"), ("x", "c b a"), (None, "z z y"), ("x", None), ("y", "")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, lang string, text string")
    found = quality.language_references(docs)
    assert [list(words) for words in found.words if words] == [["z", "y"], ["a", "b", "c"]]
    assert len(quality.language_references(docs.limit(0)).classes) == 0
