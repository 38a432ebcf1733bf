"""Interval self-join: pairs of rows with the same key whose day ranges overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastoflow.functions.text import ci


def overlapping_pairs(df: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Every unordered pair of distinct rows with equal ``key`` (collation-blind)
    whose inclusive [start, end] date ranges share a day, each pair once.

    A pair overlaps exactly when the later-starting row starts on a day the
    other covers.  So one side is expanded to the days it covers and joined to
    the other side's start day on (key, day): only overlapping pairs are ever
    produced, never all pairs of a key, and a frequent key spreads over days.
    Ties on the start day are broken by id so each pair appears once.
    Output columns: ``a_*`` and ``b_*`` copies of the input columns.
    """
    cols = df.columns
    a = df.select(*[F.col(c).alias(f"a_{c}") for c in cols],
                  F.explode(F.sequence(F.col(start), F.col(end))).alias("__day"))
    b = df.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    cond = ((ci(a[f"a_{key}"]) == ci(b[f"b_{key}"]))
            & (a["__day"] == b[f"b_{start}"])
            & ((a[f"a_{start}"] < b[f"b_{start}"])
               | ((a[f"a_{start}"] == b[f"b_{start}"]) & (a[f"a_{id_col}"] < b[f"b_{id_col}"]))))
    return a.join(b, cond, "inner").drop("__day")
