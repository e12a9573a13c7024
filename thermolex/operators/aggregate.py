"""Counting and policy-aware means.

Every aggregate here is algebraic (count, sum, avg, min, max), so Spark runs a partial
aggregation in each task before the shuffle: a hot key such as the most frequent word
or the largest country is reduced map-side to one row per task and never concentrates
raw rows in one reducer.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolex.functions.readings import SENTINEL


class Policy(str, Enum):
    """How a mean treats the missing-value sentinel and unparsable readings.

    * ``drop``: rows with no number or with the sentinel are left out; a group with
      nothing left has no row.
    * ``keep_sentinel``: rows with no number are left out; the sentinel is averaged
      in like any value.
    * ``zero_fill``: no number counts as 0.0; sentinel rows are skipped inside the
      mean but keep their group, whose mean is then null.
    """

    DROP = "drop"
    KEEP_SENTINEL = "keep_sentinel"
    ZERO_FILL = "zero_fill"


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Occurrences of every key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def policy_filter(t: Column, policy: Policy) -> Column | None:
    """The row filter a policy applies before grouping, or None."""
    policy = Policy(policy)
    if policy is Policy.DROP:
        return t.isNotNull() & (t != F.lit(SENTINEL))
    if policy is Policy.KEEP_SENTINEL:
        return t.isNotNull()
    return None


def policy_mean(t: Column, policy: Policy) -> Column:
    """The mean aggregate of a policy, to use after ``policy_filter``."""
    policy = Policy(policy)
    if policy is Policy.ZERO_FILL:
        filled = F.coalesce(t, F.lit(0.0))
        return F.avg(F.when(filled != F.lit(SENTINEL), filled))
    return F.avg(t)


def mean_by(
    df: DataFrame, keys: list[str], t: Column, policy: Policy = Policy.DROP, name: str = "avg_temp"
) -> DataFrame:
    """Mean of ``t`` per key under a missing-value policy."""
    condition = policy_filter(t, policy)
    rows = df if condition is None else df.where(condition)
    return rows.groupBy(*keys).agg(policy_mean(t, policy).alias(name))
