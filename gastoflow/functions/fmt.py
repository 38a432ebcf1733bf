"""Report formatting: Brazilian currency, day labels, millions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def brl_currency(c: str | Column) -> Column:
    """``1234.5`` -> ``R$ 1.234,50``; ``-1234.5`` -> ``R$ -1.234,50``; NULL stays NULL.

    The amount is rounded half up to cents first (``format_number`` alone rounds
    half to even), then the separators are swapped.
    """
    grouped = F.format_number(F.round(_col(c), 2), 2)
    return F.concat(F.lit("R$ "), F.translate(grouped, ",.", ".,"))


def day_label(c: str | Column) -> Column:
    """``378`` -> ``378 dias``; NULL stays NULL."""
    return F.concat(_col(c).cast("string"), F.lit(" dias"))


def in_millions(c: str | Column) -> Column:
    return _col(c) / F.lit(1_000_000)
