"""Parsers for the feed's Brazilian text formats, as native expressions.

* amounts: ``1.234,50`` -> ``1234.50``.  Every '.' is deleted (so ``1.5`` reads as
  ``15.00``), ',' becomes the decimal point, and the value is rounded half up to
  two places into ``decimal(10,2)``.
* dates: day/month/four-digit year, one or two digits for day and month.
* sequence numbers: non-negative integers below 2**31.

Each parser has a matching ``*_is_convertible`` predicate: true when the text is
blank (NULL is allowed) or converts.  A non-blank value that does not convert
parses to NULL here and is reported by the validation jobs instead of failing
inside an expression, so a bad value in a row that is later dropped never
aborts a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gastoflow.functions.text import clean_text

# A signed decimal number once thousands dots are gone and the comma is a point.
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_UNSIGNED_TEXT = r"^[0-9]+\z"
DATE_PATTERN = "d/M/yyyy"


def amount_text(c: str | Column) -> Column:
    """Amount text with spaces stripped, every '.' deleted and ',' turned into '.' (blank: NULL)."""
    # translate maps ',' to '.' and deletes '.', in one pass
    return F.translate(clean_text(c), ",.", ".")


def amount_from_text(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Parse the output of ``amount_text``."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def date_from_text(text: Column) -> Column:
    """Parse cleaned date text (``clean_text``)."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, DATE_PATTERN))


def unsigned_from_text(text: Column) -> Column:
    """Parse cleaned sequence text (``clean_text``)."""
    return F.when(text.rlike(_UNSIGNED_TEXT), text.try_cast("int"))


def parse_amount(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    return amount_from_text(amount_text(c), precision, scale)


def amount_is_convertible(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    return amount_text(c).isNull() | parse_amount(c, precision, scale).isNotNull()


def parse_date(c: str | Column) -> Column:
    return date_from_text(clean_text(c))


def date_is_convertible(c: str | Column) -> Column:
    return clean_text(c).isNull() | parse_date(c).isNotNull()


def parse_unsigned(c: str | Column) -> Column:
    return unsigned_from_text(clean_text(c))


def unsigned_is_convertible(c: str | Column) -> Column:
    return clean_text(c).isNull() | parse_unsigned(c).isNotNull()
