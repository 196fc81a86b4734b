"""Configuration for a load of the returns fact table."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from tillmart.functions.codes import FIRST_COMPANY_STORE, RETURN_TYPE


@dataclass(frozen=True)
class LoadRules:
    """Document selection and transformation settings for a load.

    ``as_of`` and ``months`` define the document date window; ``months=None`` includes every return with a date.
    By default, business key matching ignores case and padding, and nulls never match. With
    ``exact_keys``, matching is exact and null-safe, which maps rows with a null key to a
    dimension's "unknown" member. ``fill_blank`` replaces null strings with a single space.
    """

    as_of: date = field(default_factory=date.today)
    months: int | None = 6
    document_type: str = RETURN_TYPE
    first_company_store: str = FIRST_COMPANY_STORE
    exact_keys: bool = False
    fill_blank: bool = False


# The last closed period. Load reports default to it so that they are reproducible.
CLOSED_PERIOD = LoadRules(as_of=date(2024, 8, 31))
