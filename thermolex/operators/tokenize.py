"""Turning lines into one row per word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolex.functions.words import normalize_piece, split_pieces

# Characters kept when a whole line is normalised at once: word characters and the
# separator itself, so that splitting afterwards yields the normalised pieces.
NOT_WORD_OR_SPACE = "[^a-zA-Z0-9 ]"


def normalized_line(line: Column, lower_first: bool = False) -> Column:
    """The line with every piece normalised in place, separators kept.

    Normalising the line once and splitting afterwards gives the same words as
    normalising each piece: the space is the only separator and survives, and
    lower-casing never creates or removes a space. One regular-expression pass per
    line is much cheaper than one per word.
    """
    if lower_first:
        return F.regexp_replace(F.lower(line), NOT_WORD_OR_SPACE, "")
    return F.lower(F.regexp_replace(line, NOT_WORD_OR_SPACE, ""))


def word_array(line: Column, lower_first: bool = False) -> Column:
    """The words of a line as an array (empty for a line without words): the
    normalised line keeps only word characters and spaces, so its words are the runs
    between spaces."""
    norm = F.trim(normalized_line(line, lower_first))
    return F.when(norm == "", F.array().cast("array<string>")).otherwise(F.split(norm, " +"))


def line_words(
    lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = (), lower_first: bool = False
) -> DataFrame:
    """One row per word of each line: the ``keep`` columns and ``word``.

    Runs entirely in generated code (a regular expression, a split and an explode);
    the rows stay in the JVM.
    """
    exploded = lines.select(
        *keep, F.explode(split_pieces(normalized_line(F.col(text_col), lower_first))).alias("word")
    )
    return exploded.where(F.col("word") != "")


def piece_words(
    lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = (), lower_first: bool = False
) -> DataFrame:
    """One row per piece of each line: the ``keep`` columns, the written ``piece`` and
    the ``word`` it gives (possibly empty). Used where the written form matters."""
    exploded = lines.select(*keep, F.explode(split_pieces(F.col(text_col))).alias("piece"))
    return exploded.select(*keep, "piece", normalize_piece(F.col("piece"), lower_first).alias("word"))
