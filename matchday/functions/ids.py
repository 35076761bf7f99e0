"""Whole numbers written as text, such as club ids stored as ``'12.0'``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# Digits alone that fit a bigint, as most ids are written; these need no decimal.
_DIGITS = r"^[0-9]{1,18}$"


def _as_decimal(text: Column) -> Column:
    # A plain numeric literal check first: casting alone would accept forms
    # such as '1d' or '1e3', which are not written ids.
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("decimal(38,10)"))


def is_whole_number(text: str | Column) -> Column:
    """True when the text is a whole number (``'1.0'`` yes, ``'1.5'`` and ``'abc'`` no).

    NULL text gives NULL, so callers decide how a missing value counts.
    """
    col = F.col(text) if isinstance(text, str) else text
    value = _as_decimal(col)
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(value == F.floor(value), F.lit(False)))


def whole_number(text: str | Column) -> Column:
    """The integer a text holds (``'12.0'`` is 12), else NULL."""
    col = F.col(text) if isinstance(text, str) else text
    value = _as_decimal(col)
    return F.when(col.rlike(_DIGITS), col.try_cast("bigint")).when(
        value == F.floor(value), value.try_cast("bigint"))


def id_text(number: str | Column) -> Column:
    """An id as tables with text ids store it: 12 is ``'12.0'``."""
    col = F.col(number) if isinstance(number, str) else number
    return F.concat(col.cast("bigint").cast("string"), F.lit(".0"))
