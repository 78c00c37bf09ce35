"""Numeric column functions: strict number parsing and activations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, ASCII digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(text) -> Column:
    """The double written as plain decimal text, else null (no NaN, no exponent)."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def ascii_int(text, type_name: str = "int") -> Column:
    """The integer written as ASCII digits only, else null (also on overflow)."""
    t = _col(text)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast(type_name))


def logistic(z) -> Column:
    """``1 / (1 + exp(-z))``; saturates to 0 or 1 instead of failing."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def activation(name: str, z) -> Column:
    if name == "logistic":
        return logistic(z)
    if name == "tanh":
        return F.tanh(_col(z))
    raise ValueError(f"unknown activation {name!r}")
