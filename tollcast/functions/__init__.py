"""Column functions: time bucketing, strict parsing and network activations."""

from tollcast.functions.numeric import (
    activation,
    ascii_int,
    logistic,
    plain_decimal,
)
from tollcast.functions.time import (
    add_minutes,
    parse_date_strict,
    parse_time_strict,
    seconds_between,
    window_label,
    window_start,
)

__all__ = [
    "activation",
    "add_minutes",
    "ascii_int",
    "logistic",
    "parse_date_strict",
    "parse_time_strict",
    "plain_decimal",
    "seconds_between",
    "window_label",
    "window_start",
]
