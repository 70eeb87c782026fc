"""Text repairs: typo fixes, phone and identifier normalisation, null tokens.

Regular expressions are Java's.  They name ASCII classes explicitly and
anchor with \\A and \\z, because Java's ``$`` also matches before a final
newline.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def reusable(fn: Callable[..., Column]) -> Callable[..., Column]:
    """Reuse the expression built for the same column names.

    A Column is an unresolved expression tree, valid for any DataFrame of
    the same Spark context.  Building a large cleaning expression costs
    hundreds of calls into the JVM, so calls whose arguments are all plain
    names or constants are answered from a cache kept per Spark context.
    """
    cache: dict[tuple, Column] = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        plain = all(isinstance(a, (str, int, float, tuple)) for a in args) and all(
            isinstance(v, (str, int, float, tuple)) for v in kwargs.values())
        if not plain:
            return fn(*args, **kwargs)
        key = (SparkContext._active_spark_context, args, tuple(sorted(kwargs.items())))
        if key not in cache:
            cache[key] = fn(*args, **kwargs)
        return cache[key]

    return wrapper


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fix_typos(c: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace literal substrings, in the order given (``GGB`` -> ``GB``)."""
    out = _col(c)
    for old, new in replacements.items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


@reusable
def normalize_phone(c: ColumnOrName) -> Column:
    """Delete every ``(0)``, then every character that is not an ASCII digit.

    An extension such as ``x12`` therefore merges into the number.
    """
    no_trunk = F.replace(_col(c), F.lit("(0)"), F.lit(""))
    return F.regexp_replace(no_trunk, r"[^0-9]", "")


# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
ASCII_BLANKS = " \t\n\u000b\f\r"


def trim_blanks(c: ColumnOrName) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.trim(_col(c), F.lit(ASCII_BLANKS))


def strip_leading_zeros(c: ColumnOrName) -> Column:
    """Drop leading zeros but keep at least one character (``000`` -> ``0``)."""
    c = _col(c)
    stripped = F.ltrim(c, F.lit("0"))
    return F.when((stripped == "") & (c != ""), F.lit("0")).otherwise(stripped)


def digits_without_leading_zeros(c: ColumnOrName) -> Column:
    """All-ASCII-digit text without its leading zeros; anything else NULL."""
    c = _col(c)
    return (F.when(c.rlike(r"\A[1-9][0-9]*\z"), c)
            .when(c.rlike(r"\A[0-9]+\z"), strip_leading_zeros(c)))


@reusable
def normalize_identifier(c: ColumnOrName) -> Column:
    """Card-number normalisation.

    Delete every character that is not an ASCII letter, digit or white
    space, trim, and if the rest is all digits drop its leading zeros;
    otherwise NULL.  The result stays text, so long numbers never overflow
    and fact and dimension keys normalise identically.
    """
    c = _col(c)
    kept = F.regexp_replace(c, r"[^A-Za-z0-9\s]", "")
    # Plain numbers without leading zeros (the common case) are already
    # normal; only other values go through the repairs.
    return F.when(c.rlike(r"\A[1-9][0-9]*\z"), c).otherwise(
        digits_without_leading_zeros(trim_blanks(kept)))


@reusable
def null_tokens(c: ColumnOrName, tokens: Iterable[str]) -> Column:
    """NULL where the whole value is one of ``tokens`` (exact match)."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def null_sentinels(c: ColumnOrName, pattern: str = r"\AN/A\z") -> Column:
    """NULL where the value matches a placeholder pattern (default ``N/A``)."""
    c = _col(c)
    return F.when(~c.rlike(pattern), c)
