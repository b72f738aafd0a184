"""Reading parameters out of raw URL query strings.

A query string is ``name=value`` pairs joined by ``&``; names and values are
URL-decoded (``+`` is a space).  When a name repeats, the first value wins.
A pair that fails to decode is skipped.  All work stays in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.text import trim_ws


def query_param(query: Column | str, name: str) -> Column:
    """The decoded value of ``name`` in ``query``; NULL when absent."""
    col = F.col(query) if isinstance(query, str) else query
    pairs = F.split(F.coalesce(col, F.lit("")), "&")
    matching = F.filter(pairs, lambda p: F.try_url_decode(F.substring_index(p, "=", 1)) == F.lit(name))
    decoded = F.transform(
        matching,
        lambda p: F.when(F.instr(p, "=") > 0, F.try_url_decode(F.substring(p, F.instr(p, "=") + 1, 1 << 30))).otherwise(
            F.lit("")
        ),
    )
    return F.try_element_at(F.filter(decoded, lambda v: v.isNotNull()), F.lit(1))


def query_list(query: Column | str, name: str) -> Column:
    """Comma-separated list parameter, split, trimmed, blanks dropped; empty when absent."""
    raw = query_param(query, name)
    parts = F.transform(F.split(F.coalesce(raw, F.lit("")), ","), lambda s: trim_ws(s))
    return F.filter(parts, lambda s: s != F.lit(""))


def integer(raw: Column) -> Column:
    """``raw`` as a BIGINT if it is a decimal integer and nothing else, not even a final newline; else NULL."""
    return F.when(raw.rlike(r"^[+-]?[0-9]+\z"), raw.try_cast("bigint"))


def query_int(query: Column | str, name: str, default: int) -> Column:
    """Integer parameter; ``default`` when absent, NULL when present but not an integer."""
    raw = query_param(query, name)
    return F.when(raw.isNull(), F.lit(default).cast("bigint")).otherwise(integer(raw))
