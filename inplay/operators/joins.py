"""Joins against dimension tables with a size check before broadcasting."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension side may have to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def checked_broadcast(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``side`` only if it has at most ``limit`` rows; otherwise both sides are shuffled."""
    n = side.limit(limit + 1).count()
    return F.broadcast(side) if n <= limit else shuffled(side)


def shuffled(side: DataFrame) -> DataFrame:
    """Never broadcast ``side``, whatever size the planner expects: it takes rows that come from
    exploding a few for as few, and would collect them all on the driver."""
    return side.hint("merge")


def lookup_join(facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left",
                limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join facts to a pruned dimension side, broadcast when its size allows."""
    return facts.join(checked_broadcast(dimension, limit), on=list(on), how=how)
