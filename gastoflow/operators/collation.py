"""Grouping under the case-, accent- and trailing-space-blind collation.

Grouping directly on a collated key makes Spark fall back from hash to sort
aggregation over every input row, with an ICU comparison per row.  The
operators here keep the heavy pass binary:

* ``ci_group`` aggregates in two steps.  Step one is an ordinary hash
  aggregate (with map-side partial aggregation) on the exact spellings; step two
  merges the far smaller per-spelling result on the collated key and shows the
  smallest spelling in code-point order.  This works for aggregates that can be
  re-aggregated: sums, counts, minima, maxima.
* ``canonicalize`` replaces each spelling with its group's representative,
  joining a small spelling -> representative map back onto the rows.  After it,
  any aggregate, window or sketch can group on a plain binary column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastoflow.functions.text import ci
from gastoflow.operators.joins import bounded_broadcast


@dataclass(frozen=True)
class Agg:
    """An aggregate that splits into a per-spelling part and a merge of those parts."""

    name: str
    partial: Column
    merge: Callable[[Column], Column]
    cast: str | None = None


def ci_sum(c: str | Column, name: str, cast: str | None = None) -> Agg:
    col = F.col(c) if isinstance(c, str) else c
    return Agg(name, F.sum(col), F.sum, cast)


def ci_count(name: str, c: str | Column | None = None) -> Agg:
    col = F.lit(1) if c is None else (F.col(c) if isinstance(c, str) else c)
    return Agg(name, F.count(col), F.sum, "bigint")


def ci_min(c: str | Column, name: str) -> Agg:
    col = F.col(c) if isinstance(c, str) else c
    return Agg(name, F.min(col), F.min)


def ci_max(c: str | Column, name: str) -> Agg:
    col = F.col(c) if isinstance(c, str) else c
    return Agg(name, F.max(col), F.max)


def ci_group(df: DataFrame, keys: Sequence[str], aggs: Sequence[Agg],
             exact_keys: Sequence[str] = (), show: str = "key") -> DataFrame:
    """Group ``df`` on ``keys`` compared under the collation (plus binary ``exact_keys``).

    Each key column shows the smallest spelling in code-point order; a NULL key
    forms its own group.  With ``show="key"`` that is the smallest spelling of
    each key over all rows (so an agency reads the same in every month, and a
    state the same in every origin-destination pair); with ``show="group"``
    it is the smallest within the output group, for keys that only together
    name one thing (a city and its state).
    Output columns: keys, exact keys, then the aggregates.
    """
    keys, exact_keys = list(keys), list(exact_keys)
    per_spelling = df.groupBy(*keys, *exact_keys).agg(*[a.partial.alias(a.name) for a in aggs])
    ci_names = [f"__ci_{i}" for i in range(len(keys))]
    group_cols = [ci(k).alias(n) for k, n in zip(keys, ci_names)]
    merged = per_spelling.groupBy(*group_cols, *exact_keys).agg(
        *[F.min(k).alias(k) for k in keys],
        *[a.merge(F.col(a.name)).alias(a.name) for a in aggs],
    )
    if (exact_keys or len(keys) > 1) and show == "key":
        for k, n in zip(keys, ci_names):
            merged = merged.withColumn(k, F.min(k).over(Window.partitionBy(n)))
    out = [F.col(a.name).cast(a.cast).alias(a.name) if a.cast else F.col(a.name) for a in aggs]
    return merged.select(*keys, *exact_keys, *out)


def spelling_map(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL spellings of ``column`` with their group representative.

    Columns: ``spelling``, ``canonical`` (smallest spelling, in code-point order,
    among spellings equal under the collation).
    """
    spellings = df.select(F.col(column).alias("spelling")).where(F.col("spelling").isNotNull()).distinct()
    return spellings.select(
        "spelling",
        F.min("spelling").over(Window.partitionBy(ci("spelling"))).alias("canonical"),
    )


def canonicalize(df: DataFrame, columns: Sequence[str], max_broadcast_rows: int = 2_000_000,
                 suffix: str = "") -> DataFrame:
    """Replace each column's value by its group representative (NULL stays NULL).

    The spelling map is materialised and counted first; it is broadcast only
    when that count is within ``max_broadcast_rows``, otherwise the join
    shuffles like any other equi-join.
    """
    out = df
    for column in columns:
        mapping = bounded_broadcast(spelling_map(df, column), max_broadcast_rows)
        target = column + suffix
        out = (out.join(mapping, out[column] == mapping["spelling"], "left")
                  .drop("spelling")
                  .withColumnRenamed("canonical", "__canonical"))
        if suffix:
            out = out.withColumnRenamed("__canonical", target)
        else:
            out = out.drop(column).withColumnRenamed("__canonical", column)
    return out
