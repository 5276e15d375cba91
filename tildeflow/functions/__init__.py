"""Column expressions shared by every layer; all are built-in Spark expressions."""

from tildeflow.functions.dates import parse_listing_date
from tildeflow.functions.identity import product_uuid, source_id
from tildeflow.functions.text import (
    base_name,
    clean_field,
    pad_key,
    search_text,
    status_hint,
    strip_line,
    y_flag,
    yes_flag,
)

__all__ = [
    "base_name",
    "clean_field",
    "pad_key",
    "parse_listing_date",
    "product_uuid",
    "search_text",
    "source_id",
    "status_hint",
    "strip_line",
    "y_flag",
    "yes_flag",
]
