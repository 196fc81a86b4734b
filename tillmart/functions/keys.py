"""Business key normalisation for joins and comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    substring_index,
    trim,
    upper,
)


def canonical(code: Column | str) -> Column:
    """Trim and uppercase a code to match the databases, which ignore case and surrounding spaces."""
    return upper(trim(code))


def verbatim(code: Column | str) -> Column:
    """Build a null-safe, exact-match join key that distinguishes null from the empty string."""
    return coalesce(concat(lit("="), code), lit(""))


def identification_number(tax_id: Column | str) -> Column:
    """Extract the number from a ``number-checkdigit`` tax ID, stripping surrounding whitespace and separators."""
    whitespace_pattern = r"[\s\x1C-\x1F]+"
    return regexp_replace(
        substring_index(tax_id, "-", 1),
        rf"(?U)\A{whitespace_pattern}|{whitespace_pattern}\z",
        "",
    )


def client_key(tax_id: Column | str) -> Column:
    """Derive the client business key from an account's tax ID."""
    return upper(identification_number(tax_id))


def product_label(code: Column | str, description: Column | str) -> Column:
    """Format a product label for chart legends."""
    return concat(code, lit(" - "), description)
