"""Keeping the latest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, compared left to
    right, with its ``values``.

    Expressed as ``max(struct(order..., values...))``: struct comparison is
    lexicographic, so the winner is chosen by an ordinary aggregate with a partial
    step in every task. Repeated deliveries of a key collapse before the shuffle, and
    no per-key list or window frame is ever built. Null keys group together, so a null
    state equals a null state.
    """
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *values]])
