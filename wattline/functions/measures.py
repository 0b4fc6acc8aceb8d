"""Measure parsing and weather variable codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_unicode

# A decimal number: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent. '.' is the decimal point and there is no digit grouping.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Raw weather variable codes (lower-cased) and their canonical names.
VARIABLE_NAMES = {
    "temp": "temperature",
    "temperature": "temperature",
    "rh": "humidity",
    "humidity": "humidity",
    "ws": "wind_speed",
    "rain": "rain",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """Whether a text, after trimming white space, is a plain decimal number."""
    return trim_unicode(_col(c)).rlike(DECIMAL_NUMBER)


def parse_number(c) -> Column:
    """Strict text-to-double: null for null, empty or non-numeric text."""
    t = trim_unicode(_col(c))
    return F.when(t.rlike(DECIMAL_NUMBER), t.cast("double"))


def without_nan(c) -> Column:
    """The value, with NaN turned into null so that aggregates skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def recode_variable(c, names: dict[str, str] = VARIABLE_NAMES) -> Column:
    """Canonical variable name of a raw code: lower-cased, then looked up; null when unmapped."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
    return F.try_element_at(mapping, F.lower(_col(c)))
