"""Numeric expressions: rounding rules, line totals, interest and revenue measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero (SQL ROUND)."""
    return F.round(col_of(c), scale)


def round_binary_even(c: str | Column, scale: int = 2) -> Column:
    """rint(x * 10^scale) / 10^scale: half to even on the scaled binary value,
    the rule of a pandas ``.round``."""
    p = 10.0 ** scale
    return F.rint(col_of(c) * F.lit(p)) / F.lit(p)


def line_total(price: str | Column, qty: str | Column, scale: int = 2) -> Column:
    """Price times quantity, rounded; null when either side is null."""
    return round_half_up(col_of(price) * col_of(qty), scale)


def simple_interest(principal: str | Column, rate_pct: str | Column, scale: int = 2) -> Column:
    """Principal times a percentage rate over one hundred, with no term."""
    return F.round(col_of(principal) * col_of(rate_pct) / F.lit(100), scale)


def revenue_measures(qty: str | Column, price: str | Column, rate: str | Column, cost: str | Column) -> dict[str, Column]:
    """revenue, discount_amount, net_revenue and profit, unrounded."""
    revenue = col_of(qty) * col_of(price)
    discount = revenue * col_of(rate)
    net = revenue - discount
    profit = net - col_of(cost)
    return {"revenue": revenue, "discount_amount": discount, "net_revenue": net, "profit": profit}
