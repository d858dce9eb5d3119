"""Column expressions shared by the operators."""

from wardscope.functions.expressions import (
    is_open,
    is_resolved,
    r0,
    r1,
    r2,
    r1_exact,
    one_decimal_text,
    title_words,
    safe_ratio,
    lower_equals,
)

__all__ = [
    "is_open",
    "is_resolved",
    "r0",
    "r1",
    "r2",
    "r1_exact",
    "one_decimal_text",
    "title_words",
    "safe_ratio",
    "lower_equals",
]
