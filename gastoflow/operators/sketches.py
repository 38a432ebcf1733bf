"""Mergeable sketches as two-step collated aggregates.

Spark's HLL (distinct count) and KLL (quantile) sketches are built per exact
spelling in a hash aggregate, then unioned per collated group; both are
fixed-size, so memory per group stays bounded however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gastoflow.operators.collation import Agg

HLL_LG_K = 14       # relative standard error about 0.8%
KLL_K = 4096        # normalised rank error well below 0.1%


def distinct_sketch(c: str | Column, name: str, lg_k: int = HLL_LG_K) -> Agg:
    col = F.col(c) if isinstance(c, str) else c
    return Agg(name, F.hll_sketch_agg(col, lg_k), lambda s: F.hll_union_agg(s))


def quantile_sketch_bigint(c: str | Column, name: str, k: int = KLL_K) -> Agg:
    col = F.col(c) if isinstance(c, str) else c
    return Agg(name, F.kll_sketch_agg_bigint(col, F.lit(k)), lambda s: F.kll_merge_agg_bigint(s))
