"""What a word is.

A line is split at every space character (U+0020) only, so tabs and no-break spaces
stay inside a piece. Each piece loses every character that is not an ASCII letter or
digit and is lower-cased; pieces left empty are not words. Punctuation therefore joins
rather than separates (``well-known`` gives ``wellknown``), and digit strings keep
their leading zeros.

The two orders of stripping and lower-casing differ only where a non-ASCII letter
lower-cases to an ASCII one: ``İstanbul`` gives ``stanbul`` when stripping first and
``istanbul`` when lower-casing first; the Kelvin sign becomes ``k`` only when
lower-casing first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The single separator between pieces: the space character, as a regular expression.
PIECE_SEPARATOR = " "
# Characters that survive normalisation, as a negated regular-expression class.
NOT_WORD_CHAR = "[^a-zA-Z0-9]"


def split_pieces(line: Column) -> Column:
    """The pieces of a line: an array with one entry per space-separated piece.

    A line with k spaces has k+1 pieces; the empty line has one empty piece.
    """
    return F.split(line, PIECE_SEPARATOR, -1)


def normalize_piece(piece: Column, lower_first: bool = False) -> Column:
    """The word a piece gives, or the empty string when nothing is left."""
    if lower_first:
        return F.regexp_replace(F.lower(piece), NOT_WORD_CHAR, "")
    return F.lower(F.regexp_replace(piece, NOT_WORD_CHAR, ""))
