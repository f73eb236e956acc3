"""Column expressions shared by the operators. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from starloom.functions.text import (
    customer_attributes,
    customer_hash,
    exact_number,
    normalize_key,
    number_text,
    product_hash,
)
from starloom.functions.time import calendar_parts, is_weekend, parse_feed_time

__all__ = [
    "calendar_parts",
    "customer_attributes",
    "customer_hash",
    "exact_number",
    "is_weekend",
    "normalize_key",
    "number_text",
    "parse_feed_time",
    "product_hash",
]
