"""Text helpers: white-space trimming, search patterns and form-field parsing.

All helpers return Spark ``Column`` expressions, so they run inside the JVM
and keep whole-stage code generation intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as the shop's request handlers trim it: the White_Space
# property, which covers tab, newline, vertical tab, form feed, carriage
# return, space, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.
_WS = r"\p{IsWhite_Space}"
_TRIM_RE = rf"^{_WS}+|{_WS}+$"

# An integer as a form field may hold it: optional sign, then digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  No spaces, no thousands separators.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(_col(c), _TRIM_RE, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    col = _col(c)
    return col.isNull() | (trim_ws(col) == F.lit(""))


def like_pattern(q: Column | str) -> Column:
    """Turn a search text into a ``%text%`` LIKE pattern.

    ``%`` and ``_`` stay wildcards and a backslash escapes the next character.
    A backslash before an ordinary character only stands for that character,
    so it is dropped first (Spark rejects such escapes).  A backslash at the
    very end escapes the closing ``%``, as it would in the shop's database.
    """
    text = F.regexp_replace(_col(q), r"(\\[\\%_])|\\(?=[^\\%_])", "$1")
    return F.concat(F.lit("%"), text, F.lit("%"))


def contains_text(c: Column | str, pattern: Column) -> Column:
    """Case-insensitive LIKE of ``c`` (NULL read as '') against ``pattern``."""
    return F.ilike(F.coalesce(_col(c), F.lit("")), pattern)


def parse_form_int(c: Column | str) -> Column:
    """Form-field integer: digits with an optional sign, else 0 (also on overflow)."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_TEXT), F.coalesce(col.try_cast("bigint"), F.lit(0))).otherwise(F.lit(0))


def parse_form_decimal(c: Column | str) -> Column:
    """Form-field number rounded to cents, NULL when the text is not a plain number."""
    col = _col(c)
    wide = col.try_cast("decimal(38,10)")
    return F.when(col.rlike(DECIMAL_TEXT), wide.try_cast("decimal(12,2)")).cast("decimal(12,2)")


def format_code(prefix: str, number: Column, width: int) -> Column:
    """``prefix`` followed by ``number`` zero-padded to at least ``width`` digits.

    ``format_string`` never truncates, unlike ``lpad``: 1000 stays 1000.
    """
    return F.format_string(f"{prefix}%0{width}d", number.cast("bigint"))
