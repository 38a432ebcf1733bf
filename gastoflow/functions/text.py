"""Text expressions.

Names in the feed come in case, accent and trailing-space variants of one
spelling ("São Paulo", "SAO PAULO", "São Paulo ").  Comparisons that must treat
them as one value use Spark's ICU collation ``UNICODE_CI_AI_RTRIM`` (case- and
accent-insensitive, trailing spaces ignored).  Stored strings stay binary; the
collation is applied only inside comparisons and grouping keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CI_COLLATION = "UNICODE_CI_AI_RTRIM"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: str | Column) -> Column:
    """The value under the case-, accent- and trailing-space-blind collation."""
    return F.collate(_col(c), CI_COLLATION)


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs and NBSP are kept)."""
    return F.trim(_col(c))


def clean_text(c: str | Column) -> Column:
    """Strip spaces at both ends; an empty result becomes NULL."""
    return F.nullif(strip_spaces(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or only spaces."""
    return clean_text(c).isNull()
