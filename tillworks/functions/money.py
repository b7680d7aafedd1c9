"""Exact money arithmetic. Amounts are decimals from the silver layer onward and are cast to double only for display."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, rint, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
PRECISE_PRICE = DecimalType(22, 6)


def to_money(column_name: str, decimal_type: DecimalType = MONEY) -> Column:
    """Cast a double column to decimal, rounding its shortest decimal representation half away from zero.

    Returns null for NaN, infinity and magnitudes of 1e16 or more.

    Spark's cast formats each double as a string and parses it. Nearly all amounts are whole cents of at most
    14 digits, for which arithmetic gives the same result several times faster.
    """
    amount = col(column_name)
    cents = rint(amount * 100)
    is_whole_cents = (cents / 100 == amount) & (F.abs(amount) < 1e12)
    from_cents = cents.cast("long").cast(DecimalType(15, 0)) * lit(Decimal("0.01"))
    return when(is_whole_cents, from_cents.cast(decimal_type)).otherwise(
        amount.try_cast(decimal_type)
    )


def total(amount: Column | str) -> Column:
    """Return the exact sum, or null if there are no values. The result type is stable under re-aggregation."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum, or 0 if there are no values."""
    return coalesce(total(amount), lit(0).cast(MONEY_TOTAL))


def mean_in_cents(amount: Column, count: Column) -> Column:
    """Divide a total by a positive count, rounding half away from zero to whole cents.

    Integer division is exact for any count, whereas a decimal quotient would be rounded twice.
    """
    rounding_offset = when(amount < 0, -count).otherwise(count)
    cents = call_function("div", amount * 200 + rounding_offset, count * 2)
    return (cents.cast(DecimalType(20, 0)) / 100).cast(MONEY)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times a decimal price, rounded to cents, or null for a quantity below 1 or a negative price."""
    return when((quantity > 0) & (unit_price >= 0), F.round(quantity * unit_price, 2))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for display."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
