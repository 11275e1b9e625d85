"""Column expressions shared by the sources and operators."""

from tallfit.functions.numbers import (
    ASCII_BLANK,
    DECIMAL_PATTERN,
    finite_decimal,
    is_finite,
    non_blank_fields,
    parse_decimal_array,
)
from tallfit.functions.vectors import (
    all_finite,
    as_double_array,
    dot,
    euclidean,
    format_fixed4,
    norm,
    squared_distance,
)

__all__ = [
    "ASCII_BLANK",
    "DECIMAL_PATTERN",
    "all_finite",
    "as_double_array",
    "dot",
    "euclidean",
    "finite_decimal",
    "format_fixed4",
    "is_finite",
    "non_blank_fields",
    "norm",
    "parse_decimal_array",
    "squared_distance",
]
