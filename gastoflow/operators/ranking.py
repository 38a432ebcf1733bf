"""Ranking operators: full sorts and top-k with explicit tie-breakers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as ``TakeOrderedAndProject``
    (each task keeps only its own top k, so no full sort is shuffled)."""
    return df.orderBy(*order).limit(k)


def rank_all(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order)
