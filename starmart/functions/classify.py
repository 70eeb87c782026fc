"""Derived labels: weight class, availability and sales channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _col

# Weight bands in kilograms, inclusive at both ends; anything outside
# every band (including the gaps between them, and NULL) needs a truck.
WEIGHT_BANDS: tuple[tuple[float | None, float, str], ...] = (
    (None, 2, "Light"),
    (3, 40, "Mid_Sized"),
    (41, 140, "Heavy"),
)
OVERSIZE_CLASS = "Truck_required"


def weight_class(c: ColumnOrName,
                 bands: Sequence[tuple[float | None, float, str]] = WEIGHT_BANDS,
                 otherwise: str = OVERSIZE_CLASS) -> Column:
    """Shipping class of a weight in kilograms.

    The first band is open below and excludes its upper bound (below 2 kg
    is Light); later bands include both bounds.
    """
    c = _col(c)
    out = None
    for lo, hi, label in bands:
        cond = (c < hi) if lo is None else c.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(otherwise)


def availability_flag(c: ColumnOrName, prefix: str = "Still") -> Column:
    """True when the text is ``prefix`` followed by at least one character."""
    return F.coalesce(_col(c).like(prefix + "_%"), F.lit(False))


def sales_channel(store_code: ColumnOrName, web_prefix: str = "WEB") -> Column:
    """``Web`` for store codes starting with ``web_prefix`` (case-sensitive),
    otherwise ``Offline``, NULL included."""
    return F.when(_col(store_code).startswith(web_prefix), "Web").otherwise("Offline")
