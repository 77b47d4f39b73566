"""Exact aggregations of prices and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

PRICE = DecimalType(13, 2)
COST_TYPE = DecimalType(23, 2)


def as_cost(amount: Column | str) -> Column:
    """Cast an amount to :data:`COST_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(COST_TYPE)


def sum_cost(
    amount_col: str = "adjusted_price_amt", where: Column | None = None
) -> Column:
    """Sum an amount column over the rows matching ``where``; nulls and empty sums are treated as 0."""
    return as_cost(F.sum(amount_col if where is None else when(where, col(amount_col))))


def total(count_col: str, where: Column | None = None) -> Column:
    """Sum a count column over the rows matching ``where``; nulls and empty sums are treated as 0."""
    return coalesce(
        F.sum(count_col if where is None else when(where, col(count_col))), lit(0)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
