"""The Spark word count equals a plain-Python count on random lines, for both orders
of stripping and lower-casing."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from thermolex.plans.words import count_words

# Characters the lines are drawn from: separators, punctuation, accents, digits, and
# letters whose lower case is ASCII only when lower-casing comes first.
ALPHABET = " \t \r-'.,;\"aAbBzZ09éÉçİK"


def expected(lines, lower_first):
    counts = Counter()
    for line in lines:
        for piece in line.split(" "):
            word = re.sub("[^a-z0-9]", "", piece.lower()) if lower_first else re.sub("[^a-zA-Z0-9]", "", piece).lower()
            if word:
                counts[word] += 1
    return dict(counts)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30), st.booleans())
def test_counts_match_a_plain_count(spark, lines, lower_first):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r["word"]: r["cnt"] for r in count_words(df, lower_first=lower_first).collect()}
    assert got == expected(lines, lower_first)
