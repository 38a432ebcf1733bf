"""Join helper: size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastoflow.operators.materialize import materialize


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise ``df`` once and mark it for broadcast only if its row count is bounded.

    The frame is materialised once (``materialize``) so the count and the later
    join read the same rows.  Larger frames are returned unmarked and joined by
    shuffle.
    """
    materialised = materialize(df)
    if materialised.count() <= max_rows:
        return F.broadcast(materialised)
    return materialised
