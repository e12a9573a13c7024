"""Picking named fields out of a delimited line by position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def positional_fields(line: Column, names: dict[int, str], sep: str = ",") -> list[Column]:
    """Columns for the fields at the given positions, named as given.

    A line with fewer fields gives null for the missing ones instead of failing
    (``get`` is null out of range, where indexing would throw).
    """
    parts = F.split(line, sep, -1)
    return [F.get(parts, position).alias(name) for position, name in sorted(names.items())]
