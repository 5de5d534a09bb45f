"""Money and number narrowing, as the catalog table stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schemas import MONEY

# DECIMAL(18,2) holds magnitudes below 10^16.
MONEY_LIMIT = 1e16
INT32_MIN, INT32_MAX = -2147483648, 2147483647


def rounded_amount(amount: Column) -> Column:
    """Round a double to cents, half away from zero, at its shortest decimal
    text (so 2.675 rounds to 2.68 and 13.006 to 13.01)."""
    return F.round(amount, 2)


def price_in_range(amount: Column) -> Column:
    """True when the rounded amount is finite and fits DECIMAL(18,2)."""
    r = rounded_amount(amount)
    return ~F.isnan(amount) & (F.abs(amount) != float("inf")) & (F.abs(r) < MONEY_LIMIT)


def to_money(amount: Column) -> Column:
    """Rounded amount as DECIMAL(18,2); null when out of range."""
    return F.when(price_in_range(amount), rounded_amount(amount).try_cast(MONEY))


def stock_in_range(stock: Column) -> Column:
    return stock.between(INT32_MIN, INT32_MAX)
