"""Validation and canonical forms: e-mail, phone and UUID; keys packed for joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _col, reusable

# Local part: dot-separated pieces of lower-case atext characters.
_ATEXT = r"[a-z0-9!#$%&'*+/=?^_`{|}~-]+"
# Domain: two or more labels of a-z and 0-9, hyphens only inside a label.
_LABEL = r"[a-z0-9](?:[a-z0-9-]*[a-z0-9])?"
EMAIL_PATTERN = rf"\A{_ATEXT}(?:\.{_ATEXT})*@{_LABEL}(?:\.{_LABEL})+\z"

# Digits, spaces, '_', '-', parentheses, and one optional leading '+'
# (first, or right after a leading '(').  The empty text matches.
PHONE_PATTERN = r"\A(?:\+|\(\+)?[0-9 _()\-]*\z"

_HEX4 = r"[0-9A-Fa-f]{4}"
_UUID_BODY = rf"{_HEX4}(?:-?{_HEX4}){{7}}"
UUID_PATTERN = rf"\A(?:\{{{_UUID_BODY}\}}|{_UUID_BODY})\z"
CANONICAL_UUID_PATTERN = (r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}"
                          r"-[0-9a-f]{12}\z")


def is_email(c: ColumnOrName) -> Column:
    """True when the whole value is a valid address; false for NULL."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def is_phone(c: ColumnOrName) -> Column:
    """True when the whole value is a valid phone text; false for NULL."""
    return F.coalesce(_col(c).rlike(PHONE_PATTERN), F.lit(False))


def validate_email(c: ColumnOrName) -> Column:
    """The value if it is a valid e-mail address, else NULL."""
    return F.when(is_email(c), _col(c))


def validate_phone(c: ColumnOrName) -> Column:
    """The value if it is a valid phone text, else NULL."""
    return F.when(is_phone(c), _col(c))


@reusable
def is_uuid(c: ColumnOrName) -> Column:
    """True when the text is a UUID in any accepted form (NULL for NULL)."""
    return _col(c).rlike(UUID_PATTERN)


@reusable
def canonical_uuid(c: ColumnOrName) -> Column:
    """32 hex digits in either case, with optional braces and hyphens after
    any group of four, written lower-case 8-4-4-4-12; anything else NULL."""
    c = _col(c)
    h = F.lower(F.translate(c, "{}-", ""))
    grouped = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                          F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))
    # Values already in canonical form (the common case) pass after one
    # match.  Otherwise the grouping is blanked by concatenating NULL rather
    # than placed inside a CASE branch, so that the shared
    # lower(translate(...)) is computed once per row.
    regrouped = F.concat(grouped, F.when(is_uuid(c), F.lit("")))
    return F.when(c.rlike(CANONICAL_UUID_PATTERN), c).otherwise(regrouped)


# Longer than any packed UUID or number, so that the length tells the kinds apart.
_TEXT_MARK = bytes(17)


@reusable
def packed_key(c: ColumnOrName) -> Column:
    """Any text as binary, one value for each text: 16 bytes for a canonical UUID,
    two digits a byte for a whole number of up to 30 digits.  Half as much to shuffle."""
    c = _col(c)
    return (F.when(c.rlike(CANONICAL_UUID_PATTERN), F.unhex(F.translate(c, "-", "")))
            .when(c.rlike(r"\A[1-9][0-9]{0,29}\z"), F.unhex(c))
            .otherwise(F.concat(F.lit(_TEXT_MARK), c.cast("binary"))))


@reusable
def unpacked_key(c: ColumnOrName) -> Column:
    """The text that :func:`packed_key` packed."""
    c = _col(c)
    grouped = [F.hex(F.substring(c, start, size)) for start, size in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))]
    return (F.when(F.length(c) == 16, F.lower(F.concat_ws("-", *grouped)))
            .when(F.length(c) < 16, F.ltrim(F.hex(c), F.lit("0")))
            .otherwise(F.substring(c, len(_TEXT_MARK) + 1, 2 ** 31 - 1).cast("string")))
