"""Text forms used in lookups and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive the lookup scrub: ASCII letters, digits and commas.
NOT_KEY_CHAR = "[^a-zA-Z0-9,]"


def strip_quotes(text: Column) -> Column:
    """Deletes every double quote."""
    return F.translate(text, '"', "")


def scrub_key(text: Column) -> Column:
    """Deletes all but ASCII letters, digits and commas; case is kept."""
    return F.regexp_replace(text, NOT_KEY_CHAR, "")


def decimal_text(value: Column) -> Column:
    """A double as the shortest decimal that reads back to it, with a digit after the
    point (``50.0``, ``45.25``); very large or small magnitudes use an exponent."""
    return value.cast("string")


def key_label(*parts: Column) -> Column:
    """Several keys as one label, ``a, b``."""
    return F.concat_ws(", ", *parts)


def capital_sentence(city: Column, country: Column, mean: Column) -> Column:
    """``<city> is the capital of <country> and its average temperature is <mean>``."""
    return F.concat(
        city,
        F.lit(" is the capital of "),
        country,
        F.lit(" and its average temperature is "),
        decimal_text(mean),
    )
