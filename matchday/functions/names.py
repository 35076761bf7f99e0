"""Name matching without regard to case or accents.

Names are stored as given and compared through the ``UNICODE_CI_AI``
collation, which treats case, accents and composed or decomposed Unicode
forms alike while spaces still count. The collation is applied only inside
comparisons and sorts, so outputs keep plain strings.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def fold(col: str | Column) -> Column:
    """The column under the case- and accent-insensitive collation."""
    return F.collate(F.col(col) if isinstance(col, str) else col, COLLATION)


def name_equals(col: str | Column, value: str | None) -> Column:
    """Filter for a name parameter; ``None`` matches every row."""
    if value is None:
        return F.lit(True)
    return fold(col) == F.lit(value)


def _accent_table() -> tuple[str, str]:
    """Every letter composed with marks and its base letter, from Unicode data."""
    pairs = []
    for code in range(0xC0, 0x10000):
        parts = unicodedata.normalize("NFD", chr(code))
        if len(parts) > 1 and all(map(unicodedata.combining, parts[1:])):
            pairs.append((chr(code), parts[0]))
    # Letters whose stroke is not a combining mark but which collation treats
    # as the base letter, and the other form of the Greek s.
    pairs += [("ø", "o"), ("Ø", "O"), ("ł", "l"), ("Ł", "L"), ("đ", "d"), ("Đ", "D"), ("ð", "d"),
              ("Ð", "D"), ("ħ", "h"), ("Ħ", "H"), ("ς", "σ")]
    return "".join(p[0] for p in pairs), "".join(p[1] for p in pairs)


_MARKS = "[\u0300-\u036f]"
_SRC, _DST = _accent_table()


def fold_text(col: str | Column) -> Column:
    """Lower-case text with accents removed, for pattern matching.

    Combining marks of decomposed text are dropped, composed letters of any
    alphabet become their base letter and ``ß`` becomes ``ss``.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = F.translate(F.lower(F.regexp_replace(c, _MARKS, "")), _SRC, _DST)
    return F.regexp_replace(c, "ß", "ss")


def _fold_python(text: str) -> str:
    """What :func:`fold_text` does, for a search text."""
    plain = re.sub(_MARKS, "", text).lower().translate(str.maketrans(_SRC, _DST))
    return re.sub(_MARKS, "", plain).replace("ß", "ss")


def name_contains(col: str | Column, text: str | None) -> Column:
    """Substring search ignoring case and accents; ``%`` and ``_`` are wildcards.

    ``None`` matches every row.
    """
    if text is None:
        return F.lit(True)
    pattern = _fold_python(text)
    return fold_text(col).like("%" + pattern + "%")
