"""Numeric parsing: prices, weights, staff counts and money rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _col, reusable

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_UNSIGNED = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# Kilograms per avoirdupois ounce.
KG_PER_OUNCE = "0.028349523125"


@reusable
def parse_decimal_double(c: ColumnOrName) -> Column:
    """A plain decimal number as a double; anything else (``N/A``) NULL."""
    c = _col(c)
    return F.when(c.rlike(rf"\A{PLAIN_DECIMAL}\z"), c.try_cast("double"))


def coerce_numeric(c: ColumnOrName) -> Column:
    """Text to a double where it is a plain decimal number, else NULL
    (``1d``, ``NaN`` and ``N/A`` included, which a bare cast would accept
    or reject inconsistently)."""
    return parse_decimal_double(c)


@reusable
def parse_price(c: ColumnOrName, currency: str = "£") -> Column:
    """Delete the currency sign and read a plain decimal, rounded to pence.

    Thousands separators and any other text give NULL.  The result is an
    exact ``decimal(12,2)``, so sums do not depend on partitioning.
    """
    bare = F.replace(_col(c), F.lit(currency), F.lit(""))
    exact = F.when(bare.rlike(rf"\A{PLAIN_DECIMAL}\z"), bare.try_cast("decimal(38,18)"))
    return F.round(exact, 2).try_cast("decimal(12,2)")


@reusable
def repair_integer(c: ColumnOrName) -> Column:
    """Delete ASCII letters (``J41`` -> 41, ``6n2`` -> 62), then read a whole
    number as a bigint; anything else NULL."""
    digits = F.regexp_replace(_col(c), r"[A-Za-z]", "")
    return F.when(digits.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), F.trim(digits).try_cast("bigint"))


@reusable
def weight_to_kg(c: ColumnOrName) -> Column:
    """Weight text to kilograms.

    A trailing `` .`` is ignored.  ``Nkg`` or a bare number gives N; ``Ng``
    and ``Nml`` give N/1000; ``A x Ng`` and ``A x Nml`` give A*N/1000;
    ``Noz`` gives N * 0.028349523125 rounded to 3 places; anything else
    NULL.  Kilograms are read as they stand; the rest is exact decimal
    arithmetic, converted to double at the end, but for packs with numbers
    of more than nine digits before or after the point.
    """
    w = F.regexp_replace(_col(c), r" \.\z", "")
    num = rf"({_UNSIGNED})"
    kg = rf"\A{num}(?:kg)?\z"
    metric = rf"\A{num}(?:g|ml)\z"
    pack = rf"\A{num} x {num}(?:g|ml)\z"
    ounce = rf"\A{num}oz\z"

    short = r"[0-9]{0,9}(?:\.[0-9]{0,9})?"

    def part(pattern: str, i: int, kind: str) -> Column:
        return F.regexp_extract(w, pattern, i).try_cast(kind)

    def packed(kind: str) -> Column:
        return part(pack, 1, kind) * part(pack, 2, kind)

    thousand = F.lit(1000).cast("decimal(4,0)")
    value = (
        F.when(w.rlike(metric), F.regexp_extract(w, metric, 1).try_cast("decimal(38,18)") / thousand)
        .when(w.rlike(rf"\A{short} x {short}(?:g|ml)\z"), packed("decimal(18,9)") / thousand)
        .when(w.rlike(ounce), F.round(part(ounce, 1, "decimal(24,12)") * F.lit(KG_PER_OUNCE).cast("decimal(14,12)"), 3))
    ).cast("double")
    return (F.when(w.rlike(kg), part(kg, 1, "double"))
            .when(w.rlike(pack), F.coalesce(value, packed("double") / 1000)).otherwise(value))


@reusable
def weight_to_kg_compat(c: ColumnOrName) -> Column:
    """The original conversion, which lost grams, millilitres and packs.

    Only ``16oz`` (0.454), a plain decimal number, or one followed by
    ``kg`` survive; everything else is NULL.
    """
    c = _col(c)
    num = rf"\A({PLAIN_DECIMAL})(?:kg)?\z"
    return (
        F.when(c == "16oz", F.lit(0.454))
        .when(c.rlike(num), F.regexp_extract(c, num, 1).try_cast("double"))
    )


def round_money(c: ColumnOrName, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero (2.665 -> 2.67)."""
    return F.round(_col(c), scale)
