"""Top-n, globally and per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows by ``order``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best ``n`` and only
    those reach the final merge, so the cost does not grow with the data's size.
    """
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: list[str], n: int, *order: Column, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1.

    Apply it to aggregated rows (one per group and item) so that a group's window
    holds its distinct items, not its raw rows.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(window))
    return ranked.where(F.col(rank_name) <= n)
