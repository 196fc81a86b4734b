"""Exact arithmetic on quantities and monetary amounts, independent of row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnan,
    lit,
    pmod,
    rint,
    struct,
    when,
)

MONEY = "decimal(38,8)"
QUANTITY = "decimal(38,4)"

# Maximum difference between unit values that is treated as rounding error.
PRICE_TOLERANCE = Decimal("0.01")


def unit_net() -> Column:
    """Return a document line's unit price, including VAT."""
    return col("precio_bruto_unidad") + col("iva_unidad")


def line_total(unit_value: Column) -> Column:
    """Multiply a document line's quantity by ``unit_value``, preserving all eight decimal places."""
    return (col("cantidad") * unit_value).cast(MONEY)


def line_net() -> Column:
    return line_total(unit_net())


def closest_tax_rate(rate: Column) -> Column:
    """Aggregate a line's tax rows to the rate that best matches its VAT, breaking ties by the lowest rate.

    Null and negative rates are ignored.
    """
    vat_error = F.abs(col("precio_bruto_unidad") * rate - col("iva_unidad"))
    return F.min(when(rate >= 0, struct(vat_error, rate.alias("rate"))))["rate"]


def exact_sum(amount: Column, result_type: str = MONEY) -> Column:
    """Sum the non-null values as decimals, returning 0 if there are none."""
    return coalesce(F.sum(amount.cast(result_type)), lit(0).cast(result_type))


def multiply_money(amount: Column, count: Column) -> Column:
    """Multiply a monetary amount by ``count`` without losing precision.

    Direct multiplication would reduce the scale to six, so the integer and fractional parts are multiplied separately.
    """
    integer_product = (floor(amount) * count).cast("decimal(29,0)")
    fractional_product = pmod(amount, lit(1)) * count
    return when(count == 1, amount).otherwise(
        (integer_product + fractional_product).cast(MONEY)
    )


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def to_thousandths(value: Column) -> Column:
    """Scale a point-of-sale amount by 1000, returning null for NaN.

    These amounts have up to three decimal places, so they scale to integers. Doubles sum integers exactly up
    to 2^53, so equal totals tie deterministically, at a fraction of the cost of decimal arithmetic.
    """
    scaled = value * 1000
    return (
        when(isnan(value), None)
        .when(rint(scaled) / 1000 == value, rint(scaled))
        .otherwise(scaled)
    )


def snap_to_zero(statistic: Column) -> Column:
    """Replace values within floating-point error of zero with 0."""
    return when(F.abs(statistic) < 1e-9, 0.0).otherwise(statistic)
